SELECT day, count(*) AS posts,
    count(*) FILTER (has_point AND has_place) AS point_and_place,
    count(*) FILTER (has_point AND NOT has_place) AS point_only,
    count(*) FILTER (NOT has_point AND has_place) AS place_only,
    count(*) FILTER (NOT has_point AND NOT has_place) AS neither,
    avg(has_point::INTEGER) AS point_share,
    avg((has_point OR has_place)::INTEGER) AS tagged_share
FROM (SELECT day, lon IS NOT NULL AS has_point, place IS NOT NULL AS has_place FROM posts)
GROUP BY day
