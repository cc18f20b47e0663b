WITH distances AS (
    SELECT id, town_id,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(p.lat::DOUBLE - t.lat) / 2) ** 2
            + cos(radians(p.lat::DOUBLE)) * cos(radians(t.lat))
                * sin(radians(p.lon::DOUBLE - t.lon) / 2) ** 2
        ))) AS km
    FROM posts AS p
    JOIN (SELECT * FROM gazetteer WHERE abs(lon) <= 180 AND abs(lat) <= 90) AS t
        ON t.lat BETWEEN p.lat - 1 AND p.lat + 1
),
nearest AS (
    SELECT id, first(town_id ORDER BY km, town_id) AS town_id
    FROM distances
    WHERE km <= 25
    GROUP BY id
)
SELECT town_id, town, gazetteer.country_code,
    count(*) AS posts, count(DISTINCT author_id) AS authors
FROM posts AS p LEFT JOIN nearest USING (id) LEFT JOIN gazetteer USING (town_id)
WHERE p.lon IS NOT NULL
GROUP BY ALL
HAVING authors >= 3
