-- The listens with a user and a valid time, numbered within their user and by run of one level.
SELECT *, (sum(level_changed) OVER (PARTITION BY user_id ORDER BY listen_no))::BIGINT AS change_group
FROM (
    SELECT *, row_number() OVER history AS listen_no, lag(level) OVER history AS prev_level,
           if(lag(level) OVER history IS NULL OR lag(level) OVER history <> level, 1, 0) AS level_changed
    FROM {listens}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset)
)
