-- The greatest load at a listen's start on each day, from one sweep over all starts and stops.
WITH played AS (
    SELECT DISTINCT user_id, session_id, ts, play_ms FROM {listens} WHERE event_time IS NOT NULL AND play_ms IS NOT NULL
), loads AS (
    SELECT epoch_ms(instant) AS moment, step, sum(step) OVER (ORDER BY instant) AS playing
    FROM (SELECT ts AS instant, 1 AS step FROM played UNION ALL SELECT ts + play_ms, -1 FROM played)
)
SELECT moment::DATE AS listen_date, count(*) AS starts, max(playing)::BIGINT AS peak,
       first(moment ORDER BY playing DESC, moment) AS peak_time
FROM loads
WHERE step = 1
GROUP BY ALL
