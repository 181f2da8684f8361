-- Each field and JSON type per topic, with its share of the topic's well-formed messages.
SELECT topic, field, json_type, count(*) AS messages, count(*) / objects AS share, min(arrival_time) AS first_seen,
       max(arrival_time) AS last_seen, declared
FROM {message_fields} AS fields
JOIN (SELECT topic, count(body) AS objects FROM {message_objects} GROUP BY topic) AS totals USING (topic)
GROUP BY topic, field, json_type, objects, declared
