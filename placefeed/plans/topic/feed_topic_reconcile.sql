WITH landings AS (
    SELECT id, count(*) AS landed, min(received_at) AS first_landed FROM feed_payloads GROUP BY id
),
sendings AS (
    SELECT id, count(*) AS copies, min(msg_time) AS first_sent FROM topic_payloads GROUP BY id
)
SELECT id, landed, coalesce(copies, 0) AS published,
    CASE published WHEN 0 THEN 'lost' WHEN 1 THEN 'once' ELSE 'repeated' END AS status,
    epoch_us(first_sent) // 1000 - epoch_us(first_landed) // 1000 AS delay_ms
FROM landings LEFT JOIN sendings USING (id)
WHERE id IS NOT NULL
