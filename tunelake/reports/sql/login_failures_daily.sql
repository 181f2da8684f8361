-- Each day's login attempts and failures, and the failures that a login follows within ten minutes.
WITH tried AS (
    SELECT * FROM {all_events} WHERE event_time IS NOT NULL AND (NOT success OR (success AND auth = 'Logged In'))
)
SELECT event_time::DATE AS login_date, count(*) AS attempts, count(*) FILTER (NOT success) AS failures,
       failures / attempts AS failure_rate, count(DISTINCT user_id) FILTER (NOT success) AS failed_users,
       count(*) FILTER (NOT success AND followed) AS recovered
FROM (
    SELECT *, EXISTS (
        SELECT 1
        FROM tried AS login
        WHERE login.success AND login.user_id = attempt.user_id AND login.ts - attempt.ts BETWEEN 1 AND 600000
    ) AS followed
    FROM tried AS attempt
)
GROUP BY login_date
