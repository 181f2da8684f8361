-- The listens more than an hour behind the greatest capped time at a lower offset of their partition.
SELECT kafka_partition, kafka_offset, user_id, ts, max(least(ts, arrival_ms)) OVER earlier - ts AS behind_ms
FROM {all_events}
WHERE topic = 'listen_events' AND event_time IS NOT NULL
WINDOW earlier AS (PARTITION BY kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 3600000
