-- The days on which an artist's listeners are at least three times those of an average day of the week before.
SELECT *, coalesce(sum(listeners) OVER week_before, 0)::BIGINT AS prior_listeners,
       (listeners + 1) / (prior_listeners / 7 + 1) AS lift
FROM (
    SELECT artist, event_time::DATE AS listen_date, count(DISTINCT user_id) AS listeners
    FROM {listens}
    WHERE event_time IS NOT NULL AND artist IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
WINDOW week_before AS (PARTITION BY artist ORDER BY listen_date
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY 7 * (listeners + 1) >= 3 * (prior_listeners + 7)
