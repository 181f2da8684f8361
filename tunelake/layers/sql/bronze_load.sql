-- Every raw row with its times cut to seconds and its coordinates under their long names.
SELECT topic, kafka_partition, kafka_offset, ts, user_id, session_id, level,
       date_trunc('second', event_time) AS timestamp,
       epoch_ms(CASE WHEN registration BETWEEN 0 AND 253370764799999 THEN registration // 1000 * 1000 END)
           AS registration_time,
       lat AS latitude, lon AS longitude
FROM {all_events}
