WITH hours AS (
    SELECT country_code, hour_start, count(*) AS n
    FROM posts
    WHERE country_code IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT this.country_code, this.hour_start, this.n, coalesce(sum(earlier.n), 0) AS day_before
    FROM hours AS this
    LEFT JOIN hours AS earlier ON earlier.country_code = this.country_code
        AND date_diff('hour', earlier.hour_start, this.hour_start) BETWEEN 1 AND 24
    GROUP BY ALL
),
top_tags AS (
    SELECT country_code, hour_start, tag AS top_tag
    FROM post_tags
    GROUP BY country_code, hour_start, tag
    QUALIFY row_number() OVER (
        PARTITION BY country_code, hour_start ORDER BY count(*) DESC, tag
    ) = 1
)
SELECT country_code, hour_start, n AS posts, day_before / 24 AS baseline, top_tag
FROM compared LEFT JOIN top_tags USING (country_code, hour_start)
WHERE n >= 5 AND n * 24 >= 3 * day_before
    AND hour_start >= (SELECT min(hour_start) + INTERVAL 24 HOUR FROM hours)
