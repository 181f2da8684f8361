-- One row per session over all four topics.
SELECT user_id, session_id, min(event_time) AS start_time, max(ts) - min(ts) AS length_ms,
       count(*) FILTER (topic = 'page_view_events') AS page_views, count(*) FILTER (topic = 'listen_events') AS listens,
       count(*) FILTER (topic = 'status_change_events') AS status_changes,
       count(*) FILTER (NOT success) AS failed_logins,
       coalesce(sum(duration) FILTER (duration BETWEEN 1 AND 86400000), 0)::BIGINT AS play_ms,
       first(page ORDER BY ts, kafka_partition, kafka_offset) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY ts, kafka_partition, kafka_offset) FILTER (page IS NOT NULL) AS exit_page
FROM {all_events}
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, session_id
