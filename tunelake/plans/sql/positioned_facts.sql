-- One fact per listen of a signed-in user and combination of matches, with the listen's position.
SELECT kafka_partition, kafka_offset, user_key, artist_key, song_key,
       CASE WHEN event_time >= TIMESTAMP '2018-10-01' AND event_time < TIMESTAMP '2025-04-01'
            THEN ts // 3600000 * 3600 END AS date_key,
       location_key, date_trunc('second', event_time) AS timestamp, event_time::DATE AS date_part
FROM {listens} AS listen
LEFT JOIN {dim_users_load} AS version
       ON version.user_id = listen.user_id
      AND row_activation_date <= event_time::DATE AND event_time::DATE < row_expiration_date
LEFT JOIN {artist_dimension} AS performer ON performer.name = clean_artist
LEFT JOIN {song_dimension} AS entry ON entry.title = listen.song AND entry.artist_name = clean_artist
LEFT JOIN {location_dimension} AS place
       ON place.city = listen.city AND place.state_code = listen.state
      AND place.latitude = listen.lat AND place.longitude = listen.lon
WHERE listen.user_id IS NOT NULL
