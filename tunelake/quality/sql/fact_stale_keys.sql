-- The facts of the listens loaded before 2025-02-15, by how their user key stands in the full user dimension.
WITH early AS (
    SELECT * FROM listen_events WHERE ingestion_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00+00'
), versions AS {dim_users_load}, checked AS (
    SELECT date_part, user_key IN (SELECT user_key FROM versions) AS present,
           EXISTS (
               SELECT 1
               FROM versions
               WHERE versions.user_key = fact.user_key
                 AND row_activation_date <= date_part AND date_part < row_expiration_date
           ) AS in_force
    FROM (WITH listen_events AS (SELECT * FROM early) SELECT * FROM {fact_stream_load}) AS fact
    WHERE user_key IS NOT NULL
)
SELECT date_part, count(*) FILTER (in_force) AS current_rows,
       count(*) FILTER (present AND NOT in_force) AS outdated_rows, count(*) FILTER (NOT present) AS orphaned_rows
FROM checked
GROUP BY date_part
