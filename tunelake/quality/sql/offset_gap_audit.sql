-- The offsets missing between neighbouring rows of a partition.
SELECT topic, kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(arrival_time) OVER in_order AS before_time,
       arrival_time AS after_time
FROM {all_events}
WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing > 0
