SELECT country_code, day, count(*) AS posts, count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score
FROM posts JOIN post_scores USING (id)
WHERE day IS NOT NULL
GROUP BY country_code, day
