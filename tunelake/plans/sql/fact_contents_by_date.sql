-- The figures of each date that compaction must leave unchanged.
SELECT date_part, count(*) AS fact_rows, count(DISTINCT user_key) AS user_keys, count(DISTINCT song_key) AS song_keys
FROM {fact_stream_load}
GROUP BY date_part
