WITH uses AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n FROM post_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.n AS posts_a, b.n AS posts_b,
    count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.n * b.n) AS lift
FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 3
