-- Each day's listens by the level of the listener's version on that day.
SELECT event_time::DATE AS listen_date, version.level, count(*) AS listens, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (listen.level IS DISTINCT FROM version.level) AS other_level_listens
FROM {listens} AS listen
JOIN {dim_users_load} AS version USING (user_id)
WHERE row_activation_date <= event_time::DATE AND event_time::DATE < row_expiration_date
GROUP BY ALL
