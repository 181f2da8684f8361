-- The null and repeated keys of four dimensions, with the facts that carry them.
WITH defined AS (
    SELECT 'dim_users' AS dimension, user_key AS key_value FROM {dim_users_load}
    UNION ALL SELECT 'dim_songs', song_key FROM {song_dimension}
    UNION ALL SELECT 'dim_artists', artist_key FROM {artist_dimension}
    UNION ALL SELECT 'dim_location', location_key FROM {location_dimension}
), carried AS (
    SELECT unnest(['dim_users', 'dim_songs', 'dim_artists', 'dim_location']) AS dimension,
           unnest([user_key, song_key, artist_key, location_key]) AS key_value
    FROM {fact_stream_load}
)
SELECT dimension, key_value, dimension_rows, coalesce(fact_rows, 0) AS fact_rows
FROM (SELECT *, count(*) AS dimension_rows FROM defined GROUP BY ALL) AS keys
LEFT JOIN (SELECT *, count(*) AS fact_rows FROM carried GROUP BY ALL) AS facts USING (dimension, key_value)
WHERE dimension_rows > 1 OR key_value IS NULL
