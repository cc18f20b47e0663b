WITH rule_terms AS (
    SELECT rule_id, nullif(lower(trim(unnest(string_split(terms, ',')), ' ')), '') AS term
    FROM track_rules
),
matched_terms AS (
    SELECT id, unnest(tokens) AS term FROM posts
    UNION SELECT id, tag FROM post_tags WHERE NOT starts_with(tag, '#')
    UNION SELECT id, '#' || tag FROM post_tags
),
hits AS (SELECT DISTINCT rule_id, id FROM rule_terms JOIN matched_terms USING (term))
SELECT rule_id, count(id) AS posts, count(DISTINCT author_id) AS authors,
    count(*) FILTER (country_code = 'UA') AS country_posts
FROM track_rules LEFT JOIN hits USING (rule_id) LEFT JOIN posts USING (id)
GROUP BY rule_id
