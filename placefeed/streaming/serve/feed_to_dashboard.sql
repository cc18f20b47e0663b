WITH served_posts AS (
    SELECT *
    FROM feed_payloads
    WHERE in_home_box IS NOT FALSE
        AND id IS NOT NULL AND country_code = 'UA' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
)
SELECT day, count(*) AS posts, count(DISTINCT left(screen_name, 50)) AS authors,
    count(lon) AS with_point, min(event_time) AS first_time, max(event_time) AS last_time
FROM served_posts
GROUP BY day
