-- The number of rows in each table of each layer.
SELECT unnest(['raw', 'bronze']) AS layer, table_name, row_count
FROM (
    SELECT 'page_view_events' AS table_name, count(*) AS row_count FROM page_view_events
    UNION ALL SELECT 'listen_events', count(*) FROM listen_events
    UNION ALL SELECT 'auth_events', count(*) FROM auth_events
    UNION ALL SELECT 'status_change_events', count(*) FROM status_change_events
)
UNION ALL SELECT 'silver', 'dim_users', count(*) FROM {dim_users_load}
UNION ALL SELECT 'silver', 'dim_location', count(*) FROM {location_dimension}
UNION ALL SELECT 'silver', 'dim_songs', count(*) FROM {song_dimension}
UNION ALL SELECT 'silver', 'dim_artists', count(*) FROM {artist_dimension}
UNION ALL SELECT 'silver', 'dim_datetime', 24 * (DATE '2025-04-01' - DATE '2018-10-01')
UNION ALL SELECT 'gold', 'fact_stream', count(*) FROM {fact_stream_load}
UNION ALL SELECT 'gold', 'wide_fact', count(*) FROM {wide_fact_view}
