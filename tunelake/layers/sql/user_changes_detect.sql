-- The changed and new users of the later listens.
SELECT * EXCLUDE (registration_time) FROM {user_changes}
