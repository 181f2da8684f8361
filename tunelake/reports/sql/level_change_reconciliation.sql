-- Each change of level between two listens, with its earliest announcement between them.
WITH changes AS (
    SELECT kafka_partition, kafka_offset, user_id, lag(level) OVER history AS old_level, level AS new_level,
           lag(event_time) OVER history AS previous_time, event_time AS seen_time
    FROM {listens}
    WHERE user_id IS NOT NULL AND level IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset)
    QUALIFY old_level <> new_level
)
SELECT changes.*, min(announced.event_time) AS announced_time, count(announced.event_time) > 0 AS explained
FROM changes
LEFT JOIN {announced_levels} AS announced
       ON announced.user_id = changes.user_id AND announced.level = new_level
      AND announced.event_time BETWEEN previous_time AND seen_time
GROUP BY ALL
