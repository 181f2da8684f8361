-- The user dimension of all listens, with the versions marked that the first load already held.
SELECT *, to_json(final)::VARCHAR IN (SELECT to_json(loaded)::VARCHAR FROM {first_load_users} AS loaded) AS as_loaded
FROM {dim_users_load} AS final
