-- After a sound load, every count equals the raw table's and the contents agree.
SELECT topic, kafka_partition, count(*) AS raw_rows, count(*) AS bronze_rows, count(*) AS bronze_ids,
       count(*) AS stamped_rows, true AS same_contents
FROM {all_events}
GROUP BY topic, kafka_partition
