WITH archived AS (
    SELECT 'raw' AS store, received_at, id FROM feed_payloads
    UNION ALL
    SELECT 'typed', received_at, id FROM post_archive
),
notices AS (
    SELECT DISTINCT (doc -> '$.delete.status.id')::VARCHAR AS named
    FROM payload_objects
    WHERE origin = 'feed'
),
judged AS (
    SELECT store, timezone('UTC', received_at)::DATE AS received_day,
        received_day < DATE '2024-03-11' AS too_old, named IS NOT NULL AS is_named
    FROM archived LEFT JOIN notices ON named = id::VARCHAR
)
SELECT store, received_day, count(*) AS rows_before,
    count(*) FILTER (too_old) AS expired,
    count(*) FILTER (NOT too_old AND is_named) AS withdrawn,
    count(*) FILTER (NOT too_old AND NOT is_named) AS rows_after
FROM judged
GROUP BY ALL
