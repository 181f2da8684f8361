-- One row per listen with its catalog keys; the early ones that have a key were repaired.
SELECT kafka_partition, kafka_offset, user_id, event_time::DATE AS date_part, artist_key, song_key,
       ingestion_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00+00' AND coalesce(artist_key, song_key) IS NOT NULL
           AS repaired
FROM {listens} AS listen
LEFT JOIN {artist_dimension} AS performer ON performer.name = listen.clean_artist
LEFT JOIN (
    SELECT title AS song, clean_artist, min(md5(coalesce(song_id, ''))) AS song_key FROM {catalog} GROUP BY ALL
) AS entry USING (song, clean_artist)
WHERE user_id IS NOT NULL
