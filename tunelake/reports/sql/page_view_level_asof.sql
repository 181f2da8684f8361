-- Each page view with its user's last subscription change up to that moment.
SELECT viewed.kafka_partition, viewed.kafka_offset, viewed.user_id, viewed.level AS reported_level,
       change.level AS level_in_force, change.event_time AS changed_at,
       (viewed.level <> change.level) IS TRUE AS mismatch
FROM {all_events} AS viewed
LEFT JOIN {announced_levels} AS change ON change.user_id = viewed.user_id AND change.ts <= viewed.ts
WHERE viewed.topic = 'page_view_events' AND viewed.user_id IS NOT NULL AND viewed.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY viewed.kafka_partition, viewed.kafka_offset
                           ORDER BY change.ts DESC, change.kafka_partition DESC, change.kafka_offset DESC) = 1
