SELECT country_code, place_name,
    lag(event_time) OVER (one_place ORDER BY event_time) AS silent_from,
    event_time AS silent_until,
    date_diff('second', silent_from, silent_until) AS gap_seconds,
    date_diff('second', min(event_time) OVER one_place, max(event_time) OVER one_place)
        / (count(*) OVER one_place - 1) AS mean_gap
FROM posts
WHERE country_code IS NOT NULL AND place_name IS NOT NULL AND event_time IS NOT NULL
WINDOW one_place AS (PARTITION BY country_code, place_name)
QUALIFY count(*) OVER one_place >= 10 AND gap_seconds >= 12 * 3600 AND gap_seconds >= 4 * mean_gap
