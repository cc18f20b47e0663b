WITH answers AS (
    SELECT in_reply_to_status_id AS target, id, author_id, true AS is_reply FROM posts
    UNION ALL
    SELECT quoted_status_id, id, author_id, false FROM posts
),
counts AS (
    SELECT target, count(*) FILTER (is_reply) AS replies, count(*) FILTER (NOT is_reply) AS quotes,
        count(DISTINCT author_id) AS responders
    FROM answers
    WHERE target <> id
    GROUP BY target
)
SELECT row_number() OVER (ORDER BY replies + quotes DESC, target)::INTEGER AS rank,
    target AS id, replies, quotes, responders, posts.id IS NOT NULL AS collected, text
FROM counts LEFT JOIN posts ON posts.id = target
QUALIFY rank <= 100
