WITH spellings AS (
    SELECT *, lower(trim(unnest(list_append(coalesce(other_names, []), town)), ' ')) AS name
    FROM gazetteer
),
meanings AS (
    SELECT *
    FROM spellings
    WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY population DESC NULLS LAST, town_id) = 1
)
SELECT town_id, town, meanings.country_code, count(*) AS posts, count(DISTINCT author_id) AS authors
FROM posts AS p LEFT JOIN meanings ON name = lower(trim(split_part(location, ',', 1), ' '))
WHERE place IS NULL AND p.lon IS NULL
GROUP BY ALL
