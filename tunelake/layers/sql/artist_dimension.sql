-- One row per cleaned artist name with the greatest value of each column.
SELECT clean_artist AS name, max(artist_id) AS artist_id, max(artist_latitude) AS latitude,
       max(artist_longitude) AS longitude, max(artist_location) AS location, md5(max(artist_id)) AS artist_key
FROM {catalog}
WHERE artist_name IS NOT NULL
GROUP BY clean_artist
