-- Each user's volume, longest streak of days and favourite artist.
WITH heard AS (
    SELECT *, event_time::DATE AS heard_on,
           heard_on - (dense_rank() OVER (PARTITION BY user_id ORDER BY heard_on))::INTEGER AS streak
    FROM {listens}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), longest AS (
    SELECT user_id, count(DISTINCT heard_on) AS longest_streak, min(heard_on) AS streak_start
    FROM heard
    GROUP BY user_id, streak
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_streak DESC, streak_start) = 1
), favourite AS (
    SELECT user_id, artist AS top_artist, count(*) AS top_plays
    FROM heard
    WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY top_plays DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, coalesce(sum(play_ms), 0)::BIGINT AS play_ms,
       count(DISTINCT heard_on) AS active_days, min(heard_on) AS first_date, max(heard_on) AS last_date,
       longest_streak, streak_start, count(DISTINCT artist) AS artists, top_artist,
       top_plays / count(*) AS top_artist_share
FROM heard JOIN longest USING (user_id) LEFT JOIN favourite USING (user_id)
GROUP BY user_id, longest_streak, streak_start, top_artist, top_plays
