-- The catalog with null for empty text and for anything that is no number.
SELECT COLUMNS(['song_id', 'title', 'artist_name', 'artist_id', 'artist_location']),
       replace(replace(artist_name, '"', ''), '\\', '') AS clean_artist,
       nullif(nullif(COLUMNS(* EXCLUDE (song_id, title, artist_name, artist_id, artist_location)), 'inf'), '-inf')
FROM (
    SELECT nullif(COLUMNS(['song_id', 'title', 'artist_name', 'artist_id', 'artist_location']), ''),
           TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (song_id, title, artist_name, artist_id, artist_location)),
                                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM song_catalog
)
