WITH readings AS (
    SELECT DISTINCT id, author_id, source, place.country_code,
        coordinates.coordinates[1] AS x, coordinates.coordinates[2] AS y
    FROM post_archive
    WHERE coordinates IS NOT NULL
),
tried AS (
    SELECT *, [
        abs(p[1]) <= 180 AND abs(p[2]) <= 90 AND p[2] BETWEEN south::FLOAT AND north::FLOAT AND CASE
            WHEN west > east THEN p[1] >= west::FLOAT OR p[1] <= east::FLOAT
            ELSE p[1] BETWEEN west::FLOAT AND east::FLOAT
        END
        FOR p IN [[x, y], [y, x]]
    ] AS inside
    FROM readings LEFT JOIN country_boxes USING (country_code)
)
SELECT source,
    CASE
        WHEN x = 0 AND y = 0 THEN 'zero'
        WHEN inside[1] THEN 'plausible'
        WHEN inside[2] THEN 'swapped'
        WHEN (abs(x) <= 180 AND abs(y) <= 90) IS NOT TRUE THEN 'invalid'
        WHEN west IS NULL THEN 'unchecked'
        ELSE 'elsewhere'
    END AS verdict,
    count(*) AS posts, count(DISTINCT author_id) AS authors
FROM tried
GROUP BY source, verdict
