SELECT * FROM stored_by_id
UNION ALL
SELECT id, served.*
FROM topic_payloads ANTI JOIN stored_by_id USING (id)
WHERE id IS NOT NULL AND country_code = 'UA' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, partition_no, msg_offset) = 1
