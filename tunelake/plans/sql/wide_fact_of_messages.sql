-- The wide view if the only listens are those still on the broker.
WITH listen_events AS (SELECT * FROM {raw_ingest} WHERE kafka_topic = 'listen_events')
SELECT * FROM {wide_fact_view}
