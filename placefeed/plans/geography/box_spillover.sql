SELECT country_code, count(*) AS posts, count(DISTINCT author_id) AS authors,
    count(*) / sum(count(*)) OVER () AS share
FROM posts
WHERE in_home_box
GROUP BY country_code
