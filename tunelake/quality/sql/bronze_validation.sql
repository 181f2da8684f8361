-- The events that break a rule, with the names of all rules that they break.
SELECT topic, kafka_partition, kafka_offset,
       concat_ws(',',
           if(event_time IS NULL, 'bad_ts', NULL),
           if(event_time > arrival_time + INTERVAL 1 HOUR, 'future_ts', NULL),
           if(trim(user_id, ' ') <> '', NULL, 'no_user'),
           if(trim(session_id, ' ') <> '', NULL, 'no_session'),
           if(level IN ('free', 'paid'), NULL, 'bad_level'),
           if(abs(lat) > 90 OR abs(lon) > 180, 'bad_coordinates', NULL),
           if(topic <> 'listen_events' OR duration BETWEEN 1 AND 86400000, NULL, 'bad_duration')) AS reasons
FROM {all_events}
WHERE reasons <> ''
