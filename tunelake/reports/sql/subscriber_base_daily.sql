-- Every user's level on every day of the quarter, compared with the day before.
WITH days AS (
    SELECT unnest(range(DATE '2024-12-31', DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS snapshot_date
), states AS (
    SELECT snapshot_date, user_id, level, (level = 'paid') IS TRUE AS pays,
           lag((level = 'paid') IS TRUE, 1, false) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS paid_before
    FROM days
    LEFT JOIN {dim_users_load} ON row_activation_date <= snapshot_date AND snapshot_date < row_expiration_date
)
SELECT snapshot_date, count(user_id) AS known_users, count(*) FILTER (pays) AS paid_users,
       count(*) FILTER (level = 'free') AS free_users, count(*) FILTER (pays AND NOT paid_before) AS paid_gained,
       count(*) FILTER (paid_before AND NOT pays) AS paid_lost
FROM states
WHERE snapshot_date >= DATE '2025-01-01'
GROUP BY snapshot_date
