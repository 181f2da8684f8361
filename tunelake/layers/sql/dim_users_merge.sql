-- The stored versions, expired where a change ends them, and one new version per change.
WITH changes AS {user_changes}
SELECT stored.* REPLACE (coalesce(change.timestamp::DATE, row_expiration_date) AS row_expiration_date,
                         if(change.user_id IS NULL, current_row, 0) AS current_row),
       if(change.user_id IS NULL, 'kept', 'expired') AS action
FROM {first_load_users} AS stored
LEFT JOIN changes AS change ON change.user_id = stored.user_id AND stored.current_row = 1
UNION ALL
SELECT user_id, first_name, last_name, gender, new_level, registration_time, timestamp::DATE, DATE '9999-12-31', 1,
       md5(concat_ws('|', user_id, new_level, strftime(timestamp, '%Y-%m-%d %H:%M:%S'))), change_type
FROM changes
