-- The parsed messages whose position their topic's raw table does not hold.
SELECT kafka_topic AS topic, * EXCLUDE (kafka_timestamp)
FROM {raw_ingest} AS message
ANTI JOIN (SELECT topic AS kafka_topic, kafka_partition, kafka_offset FROM {all_events}) AS held
    USING (kafka_topic, kafka_partition, kafka_offset)
