SELECT country_code IS NOT DISTINCT FROM 'UA' AS by_place,
    location IS NOT DISTINCT FROM 'UA' AS by_profile,
    count(*) AS posts, count(DISTINCT author_id) AS authors,
    count(*) / sum(count(*)) OVER () AS share
FROM posts
GROUP BY by_place, by_profile
