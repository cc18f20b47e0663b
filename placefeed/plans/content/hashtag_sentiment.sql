SELECT tag, count(*) FILTER (home) AS home_posts, count(*) FILTER (NOT home) AS other_posts,
    avg(score) FILTER (home) AS home_score, avg(score) FILTER (NOT home) AS other_score
FROM (SELECT id, tag, country_code IS NOT DISTINCT FROM 'UA' AS home FROM post_tags)
JOIN post_scores USING (id)
GROUP BY tag
HAVING count(*) >= 5
