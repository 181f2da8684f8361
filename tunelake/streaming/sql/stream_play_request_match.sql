-- Each song request with the first listen that answers it within a minute.
SELECT request.kafka_partition, request.kafka_offset, request.user_id, listen.ts IS NOT NULL AS answered,
       listen.ts - request.ts AS delay_ms, listen.artist, listen.song
FROM (
    SELECT *
    FROM {all_events}
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
) AS request
LEFT JOIN (SELECT * FROM {listens} WHERE event_time IS NOT NULL) AS listen
       ON listen.user_id = request.user_id AND listen.session_id = request.session_id
      AND listen.item_in_session = request.item_in_session::HUGEINT + 1
      AND listen.ts BETWEEN request.ts AND request.ts + 60000
QUALIFY row_number() OVER (PARTITION BY request.kafka_partition, request.kafka_offset
                           ORDER BY listen.ts, listen.kafka_partition, listen.kafka_offset) = 1
