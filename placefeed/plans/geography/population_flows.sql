WITH legs AS (
    SELECT author_id,
        lag(country_code) OVER in_order AS from_code, lag(place_name) OVER in_order AS from_place,
        country_code AS to_code, place_name AS to_place
    FROM posts
    WHERE event_time IS NOT NULL AND author_id IS NOT NULL
        AND country_code IS NOT NULL AND place_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY author_id ORDER BY event_time, id)
)
SELECT from_code, from_place, to_code, to_place,
    count(*) AS moves, count(DISTINCT author_id) AS authors
FROM legs
WHERE from_code <> to_code OR from_place <> to_place
GROUP BY ALL
HAVING authors >= 3
