SELECT created_at AS event_time, screen_name, hashtags, point AS coordinates,
    country, country_code, location
FROM topic_payloads
WHERE country_code = 'UA'
