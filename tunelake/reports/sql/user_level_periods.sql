-- Each longest stretch of a user's listens with one level.
WITH flagged AS (
    SELECT *, row_number() OVER history AS listen_no,
           if(row_number() OVER history = 1 OR level IS DISTINCT FROM lag(level) OVER history, 1, 0) AS starts
    FROM {listens}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset)
)
SELECT user_id, period_no, level, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to,
       arg_max(coalesce(first_name, 'Unknown'), listen_no) AS first_name,
       arg_max(coalesce(last_name, 'Unknown'), listen_no) AS last_name,
       arg_max(coalesce(gender, 'Unknown'), listen_no) AS gender, max(event_time) AS last_listen, count(*) AS listens
FROM (SELECT *, (sum(starts) OVER (PARTITION BY user_id ORDER BY listen_no))::BIGINT AS period_no FROM flagged)
GROUP BY user_id, period_no, level
