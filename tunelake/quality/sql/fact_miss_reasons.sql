-- The listens whose facts have a null key, by dimension and reason.
WITH explained AS (
    SELECT if(user_key IS NULL, 'no_time', NULL) AS dim_users,
           CASE WHEN date_key IS NOT NULL THEN NULL
                WHEN event_time IS NULL THEN 'no_time'
                ELSE if(year(event_time) < 2025, 'before_calendar', 'after_calendar') END AS dim_datetime,
           CASE WHEN location_key IS NOT NULL THEN NULL
                ELSE if(city IS NULL OR state IS NULL, 'no_place', 'no_coordinates') END AS dim_location,
           CASE WHEN artist IS NULL THEN 'no_artist'
                WHEN clean_artist NOT IN (SELECT name FROM {artist_dimension}) THEN 'unknown_artist'
                WHEN artist_key IS NULL THEN 'artist_without_id' END AS dim_artists,
           CASE WHEN song_key IS NOT NULL THEN NULL
                WHEN song IS NULL THEN 'no_title'
                ELSE if(entry.title IS NULL, 'unknown_title', 'escaped_artist') END AS title_reason
    FROM {listens} AS listen
    JOIN {positioned_facts} AS fact USING (kafka_partition, kafka_offset)
    LEFT JOIN (SELECT DISTINCT title, clean_artist AS performer FROM {catalog}) AS entry
           ON entry.title = song AND performer = clean_artist
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
)
SELECT dimension, reason, count(*) AS listens
FROM (SELECT *, coalesce(nullif(dim_artists, 'artist_without_id'), title_reason) AS dim_songs FROM explained)
UNPIVOT (reason FOR dimension IN (dim_users, dim_datetime, dim_location, dim_artists, dim_songs))
GROUP BY ALL
