WITH stored AS (
    SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM serving_by_time
)
SELECT * FROM stored
UNION ALL
SELECT served.*
FROM topic_payloads ANTI JOIN stored USING (event_time)
WHERE country_code = 'UA' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY msg_time, partition_no, msg_offset) = 1
