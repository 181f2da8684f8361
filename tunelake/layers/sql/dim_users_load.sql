-- One version per user, run of one level and profile.
WITH versions AS (
    SELECT user_id, change_group, level, coalesce(first_name, 'Unknown') AS first_name,
           coalesce(last_name, 'Unknown') AS last_name, coalesce(gender, 'Unknown') AS gender,
           min(listen_no) AS first_listen, min(event_time) AS began, min(registered) AS registered
    FROM {level_runs}
    GROUP BY ALL
)
SELECT user_id, first_name, last_name, gender, level, date_trunc('second', registered) AS registration_time,
       began::DATE AS row_activation_date,
       lead(began::DATE, 1, DATE '9999-12-31') OVER history AS row_expiration_date,
       if(lead(began) OVER history IS NULL, 1, 0) AS current_row,
       md5(concat_ws('|', user_id, level, strftime(began, '%Y-%m-%d %H:%M:%S'))) AS user_key
FROM versions
WINDOW history AS (PARTITION BY user_id ORDER BY first_listen)
