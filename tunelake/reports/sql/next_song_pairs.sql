-- The three most frequent successors of each song within sessions.
WITH steps AS (
    SELECT artist, song, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song
    FROM {listens}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
      AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY ts, kafka_partition, kafka_offset)
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song))::INTEGER
           AS position,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM steps
WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
QUALIFY position <= 3
