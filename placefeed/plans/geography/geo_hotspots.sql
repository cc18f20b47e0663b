WITH RECURSIVE placed AS (
    SELECT author_id, floor(lon::DOUBLE * 32)::INTEGER AS x, floor(lat::DOUBLE * 32)::INTEGER AS y
    FROM posts
    WHERE lon IS NOT NULL
),
dense AS MATERIALIZED (SELECT x, y FROM placed GROUP BY x, y HAVING count(DISTINCT author_id) >= 3),
reach AS (
    SELECT x, y, [x, y] AS start FROM dense
    UNION
    SELECT dense.x, dense.y, start
    FROM reach JOIN dense ON abs(dense.x - reach.x) <= 1 AND abs(dense.y - reach.y) <= 1
),
areas AS (SELECT x, y, min(start) AS corner FROM reach GROUP BY x, y)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(DISTINCT [x, y]) AS cells,
    count(*) AS posts, count(DISTINCT author_id) AS authors
FROM placed JOIN areas USING (x, y)
GROUP BY corner
