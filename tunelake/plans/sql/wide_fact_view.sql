-- Each fact with every combination of dimension rows that carry its keys.
SELECT user_key, artist_key, song_key, date_key, location_key, timestamp, first_name, last_name, gender, level,
       user_id, entry.duration AS song_duration, entry.title AS song_name, city, state_code AS state, place.latitude,
       place.longitude, date_trunc('hour', timestamp) AS date_hour, day(timestamp)::INTEGER AS day_of_month,
       dayofweek(timestamp)::INTEGER + 1 AS day_of_week, performer.name AS artist_name
FROM {fact_stream_load} AS fact
JOIN {dim_users_load} AS version USING (user_key)
JOIN {song_dimension} AS entry USING (song_key)
JOIN {artist_dimension} AS performer USING (artist_key)
JOIN {location_dimension} AS place USING (location_key)
WHERE date_key IS NOT NULL
