-- The listens with their valid times, plausible duration and cleaned artist.
SELECT *,
       epoch_ms(CASE WHEN ts BETWEEN 0 AND 253370764799999 THEN ts END) AS event_time,
       epoch_ms(CASE WHEN registration BETWEEN 0 AND 253370764799999 THEN registration END) AS registered,
       CASE WHEN duration BETWEEN 1 AND 86400000 THEN duration END AS play_ms,
       replace(replace(artist, '"', ''), '\\', '') AS clean_artist
FROM listen_events
