SELECT box.country_code AS box_code, id,
    posts.country_code IS NOT DISTINCT FROM box.country_code AS own_country
FROM posts
JOIN country_boxes AS box ON lat BETWEEN south::FLOAT AND north::FLOAT AND CASE
    WHEN west > east THEN lon >= west::FLOAT OR lon <= east::FLOAT
    ELSE lon BETWEEN west::FLOAT AND east::FLOAT
END
