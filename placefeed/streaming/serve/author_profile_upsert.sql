SELECT author_id, screen_name,
    try_cast((doc -> '$.user.verified')::VARCHAR AS BOOLEAN) AS verified,
    try_cast((doc -> '$.user.followers_count')::VARCHAR AS BIGINT) AS followers_count,
    id AS last_post_id,
    min(event_time) OVER (PARTITION BY author_id) AS first_time,
    event_time AS last_time
FROM topic_payloads
WHERE id IS NOT NULL AND author_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY author_id
    ORDER BY event_time DESC, id DESC, msg_time DESC, partition_no DESC, msg_offset DESC
) = 1
