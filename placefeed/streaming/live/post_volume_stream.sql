SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country_code, count(*) AS posts
FROM (
    SELECT country_code,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM posts
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
