WITH fresh AS (
    SELECT id, served.* FROM posts WHERE country_code = 'UA' AND event_time IS NOT NULL
),
changed AS (SELECT * FROM fresh EXCEPT SELECT * FROM stored_by_id)
SELECT *,
    CASE WHEN id IN (SELECT id FROM stored_by_id) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_by_id ANTI JOIN changed USING (id)
