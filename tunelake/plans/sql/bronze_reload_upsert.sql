-- Each listen once, with its stable id and the first load that delivered it.
SELECT md5(concat_ws('|', kafka_topic, kafka_partition, kafka_offset)) AS bronze_id, kafka_partition, kafka_offset,
       user_id, event_time AS timestamp,
       if(ingestion_timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2) AS load_no
FROM {listens}
