-- Each user's current version and number of versions.
SELECT * EXCLUDE (row_expiration_date, current_row), count(*) OVER (PARTITION BY user_id) AS versions
FROM {dim_users_load}
QUALIFY current_row = 1
