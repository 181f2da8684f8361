-- Per song, the listens that the session's next page view ends before half of their duration.
WITH played AS (
    SELECT artist, song, play_ms,
           (SELECT min(viewed.ts)
            FROM page_view_events AS viewed
            WHERE viewed.user_id = listen.user_id AND viewed.session_id = listen.session_id
              AND viewed.ts > listen.ts AND viewed.ts <= 253370764799999) - ts AS until_next
    FROM {listens} AS listen
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
      AND event_time IS NOT NULL AND play_ms IS NOT NULL
)
SELECT artist, song, count(*) AS plays, count(until_next) AS ended, count(*) FILTER (2 * until_next < play_ms) AS skips,
       coalesce(sum(if(until_next > play_ms, play_ms, until_next)), 0)::BIGINT AS heard_ms,
       skips / nullif(ended, 0) AS skip_rate
FROM played
GROUP BY artist, song
