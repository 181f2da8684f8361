-- Null keys and fan-out of the fact per date.
SELECT date_part, count(DISTINCT (kafka_partition, kafka_offset)) AS listens, count(*) AS fact_rows,
       count(*) - count(user_key) AS no_user, count(*) - count(artist_key) AS no_artist,
       count(*) - count(song_key) AS no_song, count(*) - count(date_key) AS no_date,
       count(*) - count(location_key) AS no_location,
       count(user_key || artist_key || song_key || date_key || location_key) AS complete_rows,
       fact_rows / listens AS fan_out
FROM {positioned_facts}
GROUP BY date_part
