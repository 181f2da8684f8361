-- The messages that are no JSON object or have a declared field of the wrong type.
WITH misfits AS (
    SELECT topic, msg_partition, msg_offset, string_agg(field, ',' ORDER BY field) AS bad_fields
    FROM {message_fields}
    WHERE declared AND NOT fits
    GROUP BY ALL
)
SELECT topic, msg_partition, msg_offset, if(body IS NULL, 'malformed', 'wrong_type') AS reason, bad_fields,
       md5(msg_value) AS value_md5
FROM {message_objects} AS message
LEFT JOIN misfits USING (topic, msg_partition, msg_offset)
WHERE topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
  AND msg_value IS NOT NULL AND (body IS NULL OR bad_fields IS NOT NULL)
