-- The ten most recent rows of the wide view.
SELECT (row_number() OVER (ORDER BY timestamp DESC, user_id, level NULLS LAST, artist_name, song_name, city, state))
           ::INTEGER AS position,
       timestamp, user_id, level, artist_name, song_name, city, state
FROM {wide_fact_view}
QUALIFY position <= 10
