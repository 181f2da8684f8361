-- The catalog's distinct songs and their plays per release decade.
SELECT decade, count(*) AS songs, count(heard) AS played_songs, coalesce(sum(heard), 0)::BIGINT AS plays,
       count(heard) / count(*) AS played_share
FROM (
    SELECT title AS song, artist_name AS artist, min(year) FILTER (year > 0) // 10 * 10 AS decade
    FROM {song_dimension}
    GROUP BY ALL
) AS offered
LEFT JOIN (SELECT song, artist, count(*) AS heard FROM listen_events GROUP BY ALL) AS played USING (song, artist)
GROUP BY decade
