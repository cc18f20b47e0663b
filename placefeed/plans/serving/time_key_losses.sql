WITH seconds AS (
    SELECT day, event_time, count(*) AS n
    FROM posts
    WHERE country_code = 'UA' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT day, sum(n)::BIGINT AS posts, count(*) AS kept, sum(n - 1)::BIGINT AS lost,
    sum(n - 1) / sum(n) AS lost_share, max(n) AS peak
FROM seconds
GROUP BY day
