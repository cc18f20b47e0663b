WITH links AS (SELECT id, author_id, day, unnest(entities.urls).expanded_url AS url FROM posts),
hosts AS (
    SELECT DISTINCT id, author_id, day,
        regexp_replace(lower(regexp_extract(url, '(?i)^https?://([^/?#:]*)', 1)), '^www\.', '')
            AS host
    FROM links
    WHERE day IS NOT NULL AND host <> ''
),
counts AS (
    SELECT day, host, count(DISTINCT author_id) AS authors, count(*) AS posts
    FROM hosts
    GROUP BY ALL
)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY authors DESC, posts DESC, host)::INTEGER AS rank,
    host, authors, posts
FROM counts
QUALIFY rank <= 10
