-- Each stored row, then each new message, once for raw and once for bronze.
SELECT layer, topic, kafka_partition, kafka_offset, ts, user_id,
       epoch_ms(CASE WHEN layer = 'bronze' AND ts BETWEEN 0 AND 253370764799999 THEN ts // 1000 * 1000 END)
           AS timestamp,
       delivery
FROM (
    SELECT topic, kafka_partition, kafka_offset, ts, user_id, 1 AS delivery FROM {all_events}
    UNION ALL SELECT topic, kafka_partition, kafka_offset, ts, user_id, 2 FROM {unseen_messages}
), (VALUES ('raw'), ('bronze')) AS layers (layer)
