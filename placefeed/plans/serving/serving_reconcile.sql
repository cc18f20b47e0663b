WITH expected AS (
    SELECT id, served.*
    FROM topic_payloads
    WHERE id IS NOT NULL AND country_code = 'UA' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, partition_no, msg_offset) = 1
)
SELECT coalesce(e.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'differs' END
        AS status,
    CASE WHEN e.id = s.id THEN concat_ws(
        ',',
        CASE WHEN e.event_time IS DISTINCT FROM s.event_time THEN 'event_time' END,
        CASE WHEN e.screen_name IS DISTINCT FROM s.screen_name THEN 'screen_name' END,
        CASE WHEN e.text IS DISTINCT FROM s.text THEN 'text' END,
        CASE WHEN e.country IS DISTINCT FROM s.country THEN 'country' END,
        CASE WHEN e.location IS DISTINCT FROM s.location THEN 'location' END
    ) END AS differing
FROM expected AS e
FULL JOIN (SELECT * FROM stored_by_id WHERE country_code = 'UA') AS s ON e.id = s.id
WHERE differing IS DISTINCT FROM ''
