-- Each user's page views, cut after every pause of more than 30 minutes.
WITH flagged AS (
    SELECT *, if(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, 1, 0) AS after_pause
    FROM {all_events}
    WHERE topic = 'page_view_events' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS views,
       count(*) FILTER (page = 'NextSong') AS song_views
FROM (SELECT *, sum(after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM flagged)
GROUP BY user_id, visit_no
