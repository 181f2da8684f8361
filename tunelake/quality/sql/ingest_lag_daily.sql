-- Lag and loading delay per topic and arrival date.
SELECT topic, arrival_time::DATE AS arrival_date, count(*) AS events, count(*) - count(lag_ms) AS untimed,
       count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 60000) AS over_minute,
       count(*) FILTER (lag_ms > 3600000) AS over_hour, count(*) FILTER (lag_ms > 86400000) AS over_day,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms,
       max(epoch_us(ingestion_timestamp) // 1000 - arrival_ms) AS max_wait_ms
FROM (SELECT *, arrival_ms - epoch_ms(event_time) AS lag_ms FROM {all_events})
GROUP BY ALL
