-- Per user, the first later listen that introduces them or differs from their stored level.
SELECT user_id, if(stored.user_key IS NULL, 'new', 'changed') AS change_type, stored.level AS old_level,
       listen.level AS new_level, date_trunc('second', event_time) AS timestamp,
       coalesce(listen.first_name, 'Unknown') AS first_name, coalesce(listen.last_name, 'Unknown') AS last_name,
       coalesce(listen.gender, 'Unknown') AS gender, stored.user_key AS old_user_key,
       date_trunc('second', registered) AS registration_time
FROM {listens} AS listen
LEFT JOIN (SELECT * FROM {first_load_users} WHERE current_row = 1) AS stored USING (user_id)
WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-02-15 00:00:00+00' AND user_id IS NOT NULL AND event_time IS NOT NULL
  AND (stored.user_key IS NULL OR listen.level <> stored.level)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset) = 1
