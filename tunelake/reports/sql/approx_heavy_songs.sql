-- The songs with at least 0.2% of all plays.
SELECT artist, song, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM listen_events
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
QUALIFY 500 * plays >= total_plays
