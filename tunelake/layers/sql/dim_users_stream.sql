-- However the listens are cut into batches, the dimension equals a first load of all of them.
SELECT * FROM {dim_users_load}
