-- The users with neighbouring listens more than 500 km and at most 30 minutes apart.
WITH moves AS (
    SELECT user_id, event_time, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(lat - lag(lat) OVER history) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER history))
                 * sin(radians(lon - lag(lon) OVER history) / 2) ^ 2))) AS km,
           km > 500 AND ts - lag(ts) OVER history <= 1800000 AS jumped
    FROM {listens}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset)
)
SELECT user_id, count(*) AS listens, count(*) FILTER (jumped) AS jumps, max(km) FILTER (jumped) AS max_km,
       min(event_time) FILTER (jumped) AS first_jump
FROM moves
GROUP BY user_id
HAVING jumps > 0
