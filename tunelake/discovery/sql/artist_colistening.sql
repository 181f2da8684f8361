-- For each artist, the five others with the most listeners in common, from all pairs of each listener's artists.
WITH audiences AS (
    SELECT artist, user_id, count(*) OVER (PARTITION BY artist) AS audience
    FROM (SELECT DISTINCT artist, user_id FROM listen_events WHERE artist IS NOT NULL AND user_id IS NOT NULL)
)
SELECT this.artist,
       (row_number() OVER (PARTITION BY this.artist ORDER BY count(*) DESC, other.artist))::INTEGER AS position,
       other.artist AS other_artist, count(*) AS shared_listeners,
       count(*) / sqrt(this.audience * other.audience) AS cosine
FROM audiences AS this
JOIN audiences AS other ON other.user_id = this.user_id AND other.artist <> this.artist
GROUP BY this.artist, other.artist, this.audience, other.audience
HAVING count(*) >= 2
QUALIFY position <= 5
