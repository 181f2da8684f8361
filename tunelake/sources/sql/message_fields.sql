-- The top-level fields of every well-formed message; of a repeated field, the last.
SELECT topic, msg_partition, msg_offset, arrival_time, entry.key AS field, entry.value ->> '$' AS text,
       CASE entry.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE lower(entry.type)
       END AS json_type,
       CASE
           WHEN entry.type = 'NULL' THEN true
           WHEN entry.key IN ('ts', 'itemInSession', 'registration', 'status', 'duration')
               THEN entry.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(entry.value ->> '$' AS BIGINT) IS NOT NULL
           WHEN entry.key IN ('lon', 'lat') THEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           WHEN entry.key = 'success' THEN entry.type = 'BOOLEAN'
           ELSE true
       END AS fits,
       CASE
           WHEN topic NOT IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events') THEN false
           WHEN entry.key IN ('ts', 'sessionId', 'userId', 'auth', 'level', 'itemInSession', 'city', 'zip', 'state',
                              'userAgent', 'lon', 'lat', 'firstName', 'lastName', 'gender', 'registration') THEN true
           WHEN topic = 'page_view_events' THEN entry.key IN ('page', 'method', 'status')
           WHEN topic = 'listen_events' THEN entry.key IN ('artist', 'song', 'duration')
           WHEN topic = 'auth_events' THEN entry.key IN ('success', 'method', 'status')
           ELSE entry.key IN ('prevLevel', 'method', 'status', 'statusChangeType')
       END AS declared
FROM {message_objects} AS message, json_each(message.body) AS entry
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset, entry.key ORDER BY entry.id DESC) = 1
