-- The observed and the expected share of each step between two pages of a session.
WITH views AS (
    SELECT DISTINCT user_id, session_id, page, ts
    FROM {all_events}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND page IS NOT NULL AND event_time IS NOT NULL
), steps AS (
    SELECT page, next_page, count(*) AS transitions
    FROM (SELECT page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts, page) AS next_page FROM views)
    WHERE next_page IS NOT NULL
    GROUP BY ALL
), weighted AS (
    SELECT *, CASE page
        WHEN 'NextSong' THEN map(['NextSong', 'Home', 'Logout', 'Settings', 'Error'], [800, 100, 50, 30, 1])
        WHEN 'Settings' THEN map(['NextSong', 'Home', 'Logout', 'Settings', 'Error'], [400, 400, 100, 80, 1])
        WHEN 'Error' THEN map(['Home', 'NextSong', 'Settings', 'Error'], [500, 300, 100, 1])
        WHEN 'Logout' THEN map(['Login', 'Error'], [999, 1])
        WHEN 'Login' THEN map(['Home', 'Settings', 'Error'], [900, 90, 1])
        ELSE map(['NextSong', 'Home', 'Logout', 'About', 'Settings', 'Error'], [700, 100, 50, 50, 50, 1])
    END AS weights
    FROM steps
)
SELECT page, next_page, transitions, transitions / sum(transitions) OVER (PARTITION BY page) AS share,
       coalesce(weights[next_page], 0) / list_sum(map_values(weights)) AS expected_share
FROM weighted
