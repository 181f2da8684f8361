-- The distances between each artist's home and the places where the artist is played.
SELECT name AS artist_name, count(*) AS plays, count(*) FILTER (km <= 100) AS local_plays,
       local_plays / plays AS local_share, avg(km) AS mean_km
FROM (
    SELECT name, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2))) AS km
    FROM {listens} JOIN {artist_dimension} ON name = clean_artist
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
GROUP BY name
