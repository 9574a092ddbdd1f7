SELECT producer, sequence_id, message_id, topic, publish_time AT TIME ZONE 'UTC' AS publish_time, payload
FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY producer, sequence_id ORDER BY message_id) = 1
