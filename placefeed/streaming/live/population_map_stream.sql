WITH latest AS (
    SELECT floor(lon::DOUBLE / 0.25)::INTEGER AS cell_x,
        floor(lat::DOUBLE / 0.25)::INTEGER AS cell_y, day
    FROM posts
    WHERE author_id IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY event_time DESC, id DESC) = 1
)
SELECT cell_x, cell_y, count(*) AS authors, max(day) AS last_day
FROM latest
GROUP BY ALL
HAVING count(*) >= 3
