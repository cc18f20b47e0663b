WITH RECURSIVE uses AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n FROM post_tags),
closest AS MATERIALIZED (
    SELECT a.tag, a.n, b.tag AS partner
    FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.n, b.n
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (
        PARTITION BY a.tag ORDER BY count(*) / (a.n + b.n - count(*)) DESC, b.tag
    ) = 1
),
links AS (SELECT tag, partner FROM closest UNION SELECT partner, tag FROM closest),
reach AS (
    SELECT tag, tag AS member FROM closest
    UNION
    SELECT reach.tag, links.partner FROM reach JOIN links ON links.tag = reach.member
)
SELECT own.tag, own.n AS posts, first(other.tag ORDER BY other.n DESC, other.tag) AS lead_tag,
    count(*) AS group_size
FROM reach
JOIN closest AS own ON own.tag = reach.tag
JOIN closest AS other ON other.tag = reach.member
GROUP BY own.tag, own.n
