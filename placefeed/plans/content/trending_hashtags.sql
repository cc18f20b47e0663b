WITH counts AS (SELECT day, tag, count(*) AS n FROM post_tags WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT today.day, today.tag, today.n AS posts, coalesce(yesterday.n, 0) AS previous_posts,
        (today.n + 1) / (previous_posts + 1) AS growth
    FROM counts AS today
    LEFT JOIN counts AS yesterday ON yesterday.tag = today.tag AND yesterday.day = today.day - 1
)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY growth DESC, posts DESC, tag)::INTEGER AS rank,
    tag, posts, previous_posts, growth
FROM compared
WHERE posts >= 3 AND posts > previous_posts
QUALIFY rank <= 10
