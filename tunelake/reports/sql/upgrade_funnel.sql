-- The users who reach each of four steps in order, and their median wait.
WITH happened AS (
    SELECT * FROM {all_events} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), logged_in AS (
    SELECT user_id, min(ts) AS reached FROM happened WHERE success AND auth = 'Logged In' GROUP BY user_id
), listened AS (
    SELECT user_id, min(ts) AS reached, min(ts - logged_in.reached) AS wait
    FROM happened JOIN logged_in USING (user_id)
    WHERE topic = 'listen_events' AND level = 'free' AND ts > logged_in.reached
    GROUP BY user_id
), looked AS (
    SELECT user_id, min(ts) AS reached, min(ts - listened.reached) AS wait
    FROM happened JOIN listened USING (user_id)
    WHERE page = 'Settings' AND ts > listened.reached
    GROUP BY user_id
), upgraded AS (
    SELECT user_id, min(ts - looked.reached) AS wait
    FROM happened JOIN looked USING (user_id)
    WHERE status_change_type = 'subscription_change' AND prev_level = 'free' AND level = 'paid' AND ts > looked.reached
    GROUP BY user_id
), steps AS (
    SELECT 1 AS step_no, 'login' AS step, count(*) AS users, NULL AS waits FROM logged_in
    UNION ALL SELECT 2, 'free_listen', count(*), list(wait ORDER BY wait) FROM listened
    UNION ALL SELECT 3, 'settings', count(*), list(wait ORDER BY wait) FROM looked
    UNION ALL SELECT 4, 'upgrade', count(*), list(wait ORDER BY wait) FROM upgraded
)
SELECT step_no, step, users, users / nullif(lag(users) OVER (ORDER BY step_no), 0) AS conversion,
       waits[(users + 1) // 2] AS median_wait_ms
FROM steps
