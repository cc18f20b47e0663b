WITH measured AS (
    SELECT id,
        unnest(['text', 'screen_name', 'location', 'country', 'country_code', 'hashtags'])
            AS column_name,
        unnest([text, screen_name, location, country, country_code, hashtags_text]) AS content
    FROM posts
    WHERE event_time IS NOT NULL
)
SELECT id, column_name, length(content)::INTEGER AS value_length,
    CASE column_name WHEN 'text' THEN 200 ELSE 50 END AS width
FROM measured
WHERE value_length > width
