-- The number of rows in each table after a run on the stored history and another on the messages.
WITH unseen AS MATERIALIZED (
    SELECT * FROM {unseen_messages}
), all_listens AS MATERIALIZED (
    SELECT * FROM listen_events UNION ALL BY NAME SELECT * EXCLUDE (topic) FROM unseen WHERE topic = 'listen_events'
), stored_facts AS MATERIALIZED (
    SELECT * FROM {medallion_next_run}
)
SELECT layer, table_name, row_count + (SELECT count(*) FROM unseen WHERE topic = table_name) AS row_count
FROM {layer_row_counts} WHERE layer <> 'gold' AND table_name NOT IN ('dim_users', 'dim_location')
UNION ALL SELECT 'gold', 'fact_stream', count(*) FROM stored_facts
UNION ALL (
    WITH listen_events AS (SELECT * FROM all_listens)
    SELECT 'silver', 'dim_users', count(*) FROM {dim_users_load}
    UNION ALL SELECT 'silver', 'dim_location', count(*) FROM {location_dimension}
    UNION ALL SELECT 'gold', 'wide_fact', count(date_key)
    FROM stored_facts
    JOIN {dim_users_load} AS users USING (user_key)
    JOIN {location_dimension} AS locations USING (location_key)
    JOIN {song_dimension} AS songs USING (song_key)
    JOIN {artist_dimension} AS artists USING (artist_key)
)
