SELECT ['day_country', 'day', 'country', 'all'][grouping(day, country_code) + 1] AS grain,
    day, country_code, count(*) AS posts, count(DISTINCT screen_name) AS authors,
    count(nullif(coordinates, '')) AS with_point, count(nullif(hashtags, '')) AS with_tags
FROM (SELECT *, event_time::DATE AS day FROM stored_by_id)
GROUP BY CUBE (day, country_code)
HAVING count(*) > 0
