WITH offered AS (
    SELECT 1 AS standing, id, served.*
    FROM posts
    WHERE country_code = 'UA' AND event_time IS NOT NULL
    UNION ALL
    SELECT 2, * FROM stored_by_id
    UNION ALL
    SELECT 3, id, served.*
    FROM topic_payloads
    WHERE id IS NOT NULL AND country_code = 'UA' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, partition_no, msg_offset) = 1
)
SELECT * EXCLUDE (standing)
FROM offered
WHERE NOT EXISTS (
    SELECT 1
    FROM payload_objects
    WHERE origin = 'feed' AND (doc -> '$.delete.status.id')::VARCHAR = offered.id::VARCHAR
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY standing) = 1
