-- What each partition of the four topics holds, and how many offsets between its ends are missing.
SELECT topic, msg_partition, count(*) AS input_rows, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       make_timestamp(epoch_us(max(msg_timestamp))) AS last_arrival,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS lost_messages
FROM topic_messages
WHERE topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
GROUP BY ALL
