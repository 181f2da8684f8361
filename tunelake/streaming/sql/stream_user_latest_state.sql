-- Each user's number of events and their last known topic, level and place.
SELECT user_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
       arg_max(topic, event_no) AS last_topic, arg_max(level, event_no) FILTER (level IS NOT NULL) AS level,
       arg_max(city, event_no) FILTER (placed) AS city, arg_max(state, event_no) FILTER (placed) AS state
FROM (
    SELECT *, city IS NOT NULL AND state IS NOT NULL AS placed,
           row_number() OVER (ORDER BY ts, topic, kafka_partition, kafka_offset) AS event_no
    FROM {all_events}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY user_id
