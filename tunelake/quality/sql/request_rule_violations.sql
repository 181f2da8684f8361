-- Per topic and page, the events whose method or status is not the expected one.
WITH checked AS (
    SELECT topic, page,
           method = if(topic <> 'page_view_events' OR page IN ('NextSong', 'Login', 'Logout'), 'PUT', 'GET')
               AS method_ok,
           CASE
               WHEN success THEN status = 307
               WHEN NOT success THEN status = 401
               WHEN topic = 'auth_events' OR page IN ('Login', 'Logout') THEN status IN (307, 401)
               WHEN page = 'Error' THEN status = 404
               ELSE status = 200
           END AS status_ok
    FROM {all_events}
    WHERE topic <> 'listen_events'
)
SELECT topic, page, count(*) AS events, count(*) FILTER (method_ok IS NOT TRUE) AS bad_method,
       count(*) FILTER (status_ok IS NOT TRUE) AS bad_status,
       count(*) FILTER ((method_ok AND status_ok) IS NOT TRUE) AS violations
FROM checked
GROUP BY ALL
