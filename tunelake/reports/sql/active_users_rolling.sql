-- The distinct users of the 1, 7 and 30 days up to each active date.
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS active_on,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS joined_on
    FROM {all_events}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT active_date, count(*) FILTER (active_on = active_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on >= active_date - 6) AS users_7d, count(DISTINCT user_id) AS users_30d,
       count(*) FILTER (joined_on = active_date) AS new_users, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT active_on AS active_date FROM active)
JOIN active ON active_on BETWEEN active_date - 29 AND active_date
GROUP BY active_date
