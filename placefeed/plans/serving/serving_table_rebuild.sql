SELECT served.*
FROM posts
WHERE country_code = 'UA' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY id) = 1
