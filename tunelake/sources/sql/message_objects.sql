-- Every message, with its body as JSON if that is a well-formed UTF-8 object.
SELECT topic, msg_partition, msg_offset, msg_value, make_timestamp(epoch_us(msg_timestamp)) AS arrival_time,
       CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
