SELECT day, floor(lon::DOUBLE / 0.25)::INTEGER AS cell_x,
    floor(lat::DOUBLE / 0.25)::INTEGER AS cell_y,
    count(*) AS posts, count(DISTINCT author_id) AS authors
FROM posts
WHERE day IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
HAVING authors >= 3
