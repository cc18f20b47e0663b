WITH edges AS (
    SELECT country_code AS code, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM country_boxes
    WHERE len(outline) >= 3
        AND len([1 FOR v IN outline IF isfinite(v.lon) AND isfinite(v.lat)]) = len(outline)
),
points AS (
    SELECT id, country_code, lon::DOUBLE AS x, lat::DOUBLE AS y FROM posts WHERE lon IS NOT NULL
),
holders AS (
    SELECT id, code
    FROM points JOIN edges ON y BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY id, code
    HAVING count(*) FILTER (
        (a.lat > y) <> (b.lat > y) AND x < a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)
    ) % 2 = 1 OR bool_or(
        x BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
        AND (b.lon - a.lon) * (y - a.lat) = (b.lat - a.lat) * (x - a.lon)
    )
)
SELECT located_code, country_code AS tagged_code, count(*) AS posts
FROM points LEFT JOIN (SELECT id, min(code) AS located_code FROM holders GROUP BY id) USING (id)
GROUP BY ALL
