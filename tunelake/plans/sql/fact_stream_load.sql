-- The fact table.
SELECT * EXCLUDE (kafka_partition, kafka_offset) FROM {positioned_facts}
