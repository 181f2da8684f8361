-- The four raw tables together. event_time is null unless ts lies in the years 1970-9998.
SELECT *,
       epoch_ms(CASE WHEN ts BETWEEN 0 AND 253370764799999 THEN ts END) AS event_time,
       make_timestamp(epoch_us(kafka_timestamp)) AS arrival_time,
       epoch_us(kafka_timestamp) // 1000 AS arrival_ms
FROM (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
)
