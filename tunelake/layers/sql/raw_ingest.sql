-- Every message of the four topics with the declared fields that fit their type.
WITH accepted AS (
    SELECT topic, msg_partition, msg_offset, map(list(field), list(text)) AS v
    FROM {message_fields}
    WHERE declared AND fits
    GROUP BY ALL
)
SELECT topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
       arrival_time AS kafka_timestamp, v['ts']::BIGINT AS ts, v['sessionId'] AS session_id, v['userId'] AS user_id,
       v['auth'] AS auth, v['level'] AS level, v['itemInSession']::BIGINT AS item_in_session, v['city'] AS city,
       v['zip'] AS zip, v['state'] AS state, v['userAgent'] AS user_agent, v['lon']::DOUBLE AS lon,
       v['lat']::DOUBLE AS lat, v['firstName'] AS first_name, v['lastName'] AS last_name, v['gender'] AS gender,
       v['registration']::BIGINT AS registration, v['page'] AS page, v['method'] AS method,
       v['status']::BIGINT AS status, v['artist'] AS artist, v['song'] AS song, v['duration']::BIGINT AS duration,
       v['success']::BOOLEAN AS success, v['prevLevel'] AS prev_level, v['statusChangeType'] AS status_change_type
FROM {message_objects} AS message
LEFT JOIN accepted USING (topic, msg_partition, msg_offset)
WHERE topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
