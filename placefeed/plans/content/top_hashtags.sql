SELECT country_code, day,
    row_number() OVER (PARTITION BY country_code, day ORDER BY count(*) DESC, tag)::INTEGER AS rank,
    tag, count(*) AS posts
FROM post_tags
WHERE day IS NOT NULL
GROUP BY country_code, day, tag
QUALIFY rank <= 10
