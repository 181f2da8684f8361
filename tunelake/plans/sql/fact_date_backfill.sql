-- Per date, the stored facts and those after rebuilding the dates that later listens fall on.
WITH early AS (
    SELECT * FROM listen_events WHERE ingestion_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00+00'
), stored AS (
    WITH listen_events AS (SELECT * FROM early)
    SELECT date_part, count(*) AS facts, count(DISTINCT user_key) AS users FROM {fact_stream_load} GROUP BY ALL
), rebuilt AS (
    SELECT date_part, count(*) AS facts, count(DISTINCT user_key) AS users FROM {fact_stream_load} GROUP BY ALL
), dates AS (
    SELECT event_time::DATE AS date_part,
           bool_or(ingestion_timestamp >= TIMESTAMPTZ '2025-02-15 00:00:00+00') AS rewritten
    FROM {listens}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT dates.date_part, coalesce(stored.facts, 0) AS rows_before,
       if(rewritten, rebuilt.facts, stored.facts) AS rows_after,
       if(rewritten, rebuilt.users, stored.users) AS user_keys, rewritten
FROM dates
JOIN rebuilt ON rebuilt.date_part IS NOT DISTINCT FROM dates.date_part
LEFT JOIN stored ON stored.date_part IS NOT DISTINCT FROM dates.date_part
