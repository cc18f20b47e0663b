SELECT id, event_time, place_name, lon, lat
FROM posts
WHERE country_code = 'UA' AND in_home_box IS NOT FALSE
