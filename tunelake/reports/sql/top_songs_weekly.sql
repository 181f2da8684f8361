-- The first 20 of each week's full ranking, with the place in the ranking of the week before.
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INTEGER AS position
    FROM (
        SELECT date_trunc('week', event_time)::DATE AS week_start, artist, song, count(*) AS plays,
               count(DISTINCT user_id) AS listeners
        FROM {listens}
        WHERE event_time IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.week_start, this.position, this.artist, this.song, this.plays, this.listeners,
       earlier.position AS previous_position
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON earlier.week_start = this.week_start - 7 AND earlier.artist = this.artist AND earlier.song = this.song
WHERE this.position <= 20
