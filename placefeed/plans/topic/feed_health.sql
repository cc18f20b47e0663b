WITH sorted AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) AS arrival_hour,
        try_cast((doc -> '$.limit.track')::VARCHAR AS BIGINT) AS withheld,
        CASE
            WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN id IS NOT NULL THEN 'post'
            WHEN json_type(doc, '$.delete.status.id') LIKE '%BIGINT' THEN 'deletion'
            WHEN withheld IS NOT NULL THEN 'rate'
        END AS kind
    FROM feed_payloads
)
SELECT arrival_hour AS hour_start, count(*) AS lines,
    count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'malformed') AS malformed,
    count(*) FILTER (kind = 'post') AS posts,
    count(*) FILTER (kind = 'deletion') AS deletions,
    count(*) FILTER (kind = 'rate') AS rate_notices,
    count(*) FILTER (kind IS NULL) AS other,
    max(withheld) AS most_withheld
FROM sorted
GROUP BY arrival_hour
