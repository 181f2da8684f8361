-- The user dimension of the listens that were loaded before 2025-02-15.
WITH early AS (SELECT * FROM listen_events WHERE ingestion_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00+00')
SELECT * FROM (WITH listen_events AS (SELECT * FROM early) SELECT * FROM {dim_users_load})
