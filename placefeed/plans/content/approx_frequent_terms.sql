SELECT lang, token, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY lang)::BIGINT AS lang_tokens
FROM (SELECT coalesce(lang, 'und') AS lang, unnest(tokens) AS token FROM posts)
GROUP BY lang, token
QUALIFY occurrences * 200 >= lang_tokens
