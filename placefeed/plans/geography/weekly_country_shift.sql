WITH homes AS (
    SELECT author_id, date_trunc('week', day)::DATE AS monday, country_code
    FROM posts
    WHERE day IS NOT NULL AND author_id IS NOT NULL AND country_code IS NOT NULL
    GROUP BY author_id, monday, country_code
    QUALIFY row_number() OVER (
        PARTITION BY author_id, monday ORDER BY count(*) DESC, country_code
    ) = 1
)
SELECT later.monday AS week_start, earlier.country_code AS from_code, later.country_code AS to_code,
    count(*) AS authors, count(*) / sum(count(*)) OVER (PARTITION BY week_start, from_code) AS share
FROM homes AS earlier
JOIN homes AS later ON later.author_id = earlier.author_id AND later.monday = earlier.monday + 7
GROUP BY week_start, from_code, to_code
QUALIFY authors >= 3
