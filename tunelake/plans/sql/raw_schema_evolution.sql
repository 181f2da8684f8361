-- The listen messages, with the device type of those that arrived from 2025-03-29 on.
SELECT kafka_partition, kafka_offset, ts, user_id, artist, song, device.text AS device_type
FROM {raw_ingest} AS message
LEFT JOIN (
    SELECT * FROM {message_fields} WHERE field = 'deviceType' AND arrival_time >= TIMESTAMP '2025-03-29'
) AS device ON topic = kafka_topic AND msg_partition = kafka_partition AND msg_offset = kafka_offset
WHERE kafka_topic = 'listen_events'
