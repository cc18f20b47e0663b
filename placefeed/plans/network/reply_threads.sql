WITH RECURSIVE links AS MATERIALIZED (
    SELECT post.id, parent.id AS parent_id
    FROM posts AS post
    LEFT JOIN posts AS parent ON parent.id = post.in_reply_to_status_id AND parent.id < post.id
),
traced AS (
    SELECT id, id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM traced JOIN links ON links.parent_id = traced.id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_posts FROM traced
