-- The users of each registration week who listen in each week from then on.
WITH heard AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS listen_week,
           date_trunc('week', min(registered) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {listens}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT cohort_week, ((listen_week - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM heard
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM heard GROUP BY ALL) USING (cohort_week)
WHERE listen_week >= cohort_week
GROUP BY cohort_week, listen_week, cohort_users
