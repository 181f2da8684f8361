-- The rows of the wide view for every weekday and hour.
SELECT day_of_week, hour_of_day, count(user_id) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour_of_day FROM range(168) AS r(cell))
LEFT JOIN (SELECT *, hour(date_hour)::INTEGER AS hour_of_day FROM {wide_fact_view}) USING (day_of_week, hour_of_day)
GROUP BY ALL
