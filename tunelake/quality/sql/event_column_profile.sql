-- Statistics of each common text column of each raw table.
WITH counts AS (
    SELECT topic, column_name, value, count(*) AS frequency
    FROM {all_events}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        session_id, user_id, auth, level, city, zip, state, user_agent, first_name, last_name, gender))
    GROUP BY ALL
), listed AS (
    SELECT topic, unnest(['session_id', 'user_id', 'auth', 'level', 'city', 'zip', 'state', 'user_agent',
                          'first_name', 'last_name', 'gender']) AS column_name
    FROM (SELECT unnest(['page_view_events', 'listen_events', 'auth_events', 'status_change_events']) AS topic)
)
SELECT topic, column_name, coalesce(sum(frequency), 0)::BIGINT AS row_count,
       coalesce(sum(frequency) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(frequency) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(frequency) FILTER (value IS NOT NULL) AS top_count
FROM listed LEFT JOIN counts USING (topic, column_name)
GROUP BY ALL
