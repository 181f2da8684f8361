-- The songs with listens that are implausible or more than a second outside the catalog's lengths.
SELECT artist, song, count(*) AS listens, count(*) - count(play_ms) AS implausible,
       count(*) FILTER (play_ms < shortest * 1000 - 1000) AS too_short,
       count(*) FILTER (play_ms > longest * 1000 + 1000) AS too_long
FROM {listens} AS listen
JOIN (
    SELECT artist_name AS artist, title AS song, min(duration) AS shortest, max(duration) AS longest
    FROM {song_dimension}
    GROUP BY ALL
) AS entry USING (artist, song)
GROUP BY artist, song
HAVING implausible + too_short + too_long > 0
