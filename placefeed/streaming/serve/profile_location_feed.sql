SELECT served.*
FROM topic_payloads
WHERE location = 'UA' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY msg_time, partition_no, msg_offset) = 1
