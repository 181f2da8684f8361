-- Every hour from 2018-10-01 to the end of March 2025 or of the latest listen's day before 2100.
SELECT epoch(datetime)::BIGINT AS date_key, datetime, dayofweek(datetime)::INTEGER + 1 AS day_of_week,
       day(datetime)::INTEGER AS day_of_month, dayofyear(datetime)::INTEGER AS day_of_year,
       month(datetime)::INTEGER AS month, year(datetime)::INTEGER AS year,
       dayname(datetime) IN ('Friday', 'Saturday') AS weekend_flag, datetime >= TIMESTAMP '2025-04-01' AS added
FROM (
    SELECT unnest(range(TIMESTAMP '2018-10-01', last_day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS datetime
    FROM (
        SELECT greatest(max(event_time)::DATE, DATE '2025-03-31') AS last_day
        FROM {listens}
        WHERE event_time < TIMESTAMP '2100-01-01'
    )
)
