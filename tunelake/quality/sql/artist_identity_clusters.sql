-- Each artist id with the least id that a chain of shared names leads to.
WITH RECURSIVE aliases AS (
    SELECT DISTINCT artist_id, nullif(clean_artist, '') AS name FROM {catalog} WHERE artist_id IS NOT NULL
), reachable AS (
    SELECT artist_id, artist_id AS other_id FROM aliases
    UNION
    SELECT reachable.artist_id, namesake.artist_id
    FROM reachable
    JOIN aliases AS reached ON reached.artist_id = reachable.other_id
    JOIN aliases AS namesake ON namesake.name = reached.name
)
SELECT reachable.artist_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_ids,
       count(DISTINCT name) AS cluster_names
FROM reachable JOIN aliases ON aliases.artist_id = other_id
GROUP BY ALL
