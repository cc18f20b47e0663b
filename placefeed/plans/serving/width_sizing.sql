WITH measured AS (
    SELECT
        unnest([
            'screen_name', 'text', 'hashtags', 'coordinates', 'country', 'country_code', 'location'
        ]) AS column_name,
        length(unnest([
            screen_name, text, hashtags_text, served.coordinates, country, country_code, location
        ]))::INTEGER AS size
    FROM posts
    WHERE event_time IS NOT NULL
),
ranked AS (
    SELECT *, CASE column_name WHEN 'text' THEN 200 ELSE 50 END AS width,
        cume_dist() OVER (PARTITION BY column_name ORDER BY size) AS covered
    FROM measured
    WHERE size IS NOT NULL
)
SELECT column_name, width, count(*) AS filled, count(*) FILTER (size > width) AS cut,
    min(size) FILTER (covered >= 0.99) AS needed_width, max(size) AS longest
FROM ranked
GROUP BY column_name, width
