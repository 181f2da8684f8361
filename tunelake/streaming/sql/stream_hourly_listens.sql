-- Plays and listening time per hour and level.
SELECT date_trunc('hour', event_time) AS hour_start, level, count(*) AS plays,
       coalesce(sum(play_ms), 0)::BIGINT AS play_ms
FROM {listens}
WHERE event_time IS NOT NULL
GROUP BY ALL
