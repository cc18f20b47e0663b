SELECT zoom, floor(lon::DOUBLE / (64 / 2 ** zoom))::INTEGER AS tile_x,
    floor(lat::DOUBLE / (64 / 2 ** zoom))::INTEGER AS tile_y,
    count(*) AS posts, count(DISTINCT author_id) AS authors
FROM (SELECT author_id, lon, lat, unnest(range(13))::INTEGER AS zoom FROM posts)
WHERE lon IS NOT NULL
GROUP BY ALL
HAVING authors >= 3
