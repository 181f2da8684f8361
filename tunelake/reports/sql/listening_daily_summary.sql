-- The main listening figures of each day.
SELECT *, (sum(plays) OVER (ORDER BY listen_date RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS plays_7d
FROM (
    SELECT event_time::DATE AS listen_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS songs,
           coalesce(sum(play_ms), 0)::BIGINT AS play_ms, count(*) FILTER (level = 'paid') / count(*) AS paid_share
    FROM {listens}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
