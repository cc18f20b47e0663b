WITH judged AS (
    SELECT tokens, sentiment = 'positive' AS liked
    FROM posts JOIN sentiment_labels ON post_id = id
    WHERE sentiment IN ('positive', 'negative')
),
counts AS (
    SELECT token, count(*) FILTER (liked) AS positive_posts,
        count(*) FILTER (NOT liked) AS negative_posts
    FROM (SELECT unnest(list_distinct(tokens)) AS token, liked FROM judged)
    GROUP BY token
    HAVING count(*) >= 5
),
leans AS (
    SELECT *,
        ((positive_posts + 1) * (SELECT count(*) + 2 FROM judged WHERE NOT liked))
            / ((negative_posts + 1) * (SELECT count(*) + 2 FROM judged WHERE liked)) AS lean
    FROM counts
)
SELECT *
FROM leans ANTI JOIN sentiment_lexicon ON lower(term) = token
WHERE lean >= 2 OR lean <= 0.5
