-- The listens behind each version of the user dimension.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY first_no) AS version_no,
       * EXCLUDE (user_id, first_no)
FROM (
    SELECT user_id, change_group, coalesce(COLUMNS(['first_name', 'last_name', 'gender']), 'Unknown'), level,
           min(listen_no) AS first_no, min(event_time) AS first_listen, max(event_time) AS last_listen,
           count(*) AS listens
    FROM {level_runs}
    GROUP BY ALL
)
