-- Each listen with the level before it and the number of its run.
SELECT kafka_partition, kafka_offset, user_id, date_trunc('second', event_time) AS timestamp, level, prev_level,
       level_changed, change_group
FROM {level_runs}
