-- The catalog rows with a title and an artist, typed and keyed.
SELECT song_id, title, artist_name, duration, TRY_CAST(trunc(key) AS INTEGER) AS key, key_confidence, loudness,
       song_hotttnesss AS song_hotness, tempo, TRY_CAST(trunc(year) AS INTEGER) AS year,
       md5(coalesce(song_id, '')) AS song_key
FROM {catalog}
WHERE title IS NOT NULL AND artist_name IS NOT NULL
