WITH first_copies AS (
    SELECT id, hour_start, tokens
    FROM topic_payloads
    WHERE id IS NOT NULL AND country_code = 'UA' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, partition_no, msg_offset) = 1
),
scored AS (
    SELECT id, hour_start, coalesce(sum(weight), 0) AS score
    FROM (SELECT id, hour_start, unnest(list_append(tokens, NULL)) AS token FROM first_copies)
    LEFT JOIN token_weights USING (token)
    GROUP BY ALL
)
SELECT hour_start, count(*) AS posts, count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score
FROM scored
GROUP BY hour_start
