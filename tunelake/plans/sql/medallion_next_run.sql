-- The facts of the stored listens, and those of the new ones matched against dimensions over both.
WITH arrived AS MATERIALIZED (
    SELECT * EXCLUDE (kafka_timestamp)
    FROM {raw_ingest} AS message ANTI JOIN listen_events USING (kafka_partition, kafka_offset)
    WHERE kafka_topic = 'listen_events'
), together AS MATERIALIZED (
    SELECT * FROM listen_events UNION ALL BY NAME SELECT * FROM arrived
)
SELECT * FROM {fact_stream_load}
UNION ALL
SELECT * EXCLUDE (kafka_partition, kafka_offset)
FROM (WITH listen_events AS (SELECT * FROM together) SELECT * FROM {positioned_facts}) AS fact
SEMI JOIN arrived USING (kafka_partition, kafka_offset)
