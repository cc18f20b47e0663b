WITH sendings AS (
    SELECT count(*) AS copies, count(DISTINCT served) AS versions,
        timezone('UTC', min(msg_time)) AS first_sent, timezone('UTC', max(msg_time)) AS last_sent
    FROM topic_payloads
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT first_sent::DATE AS day, count(*) AS posts, count(*) FILTER (copies > 1) AS resent,
    count(*) FILTER (versions > 1) AS changed,
    max(date_diff('second', first_sent, last_sent)) AS longest_seconds
FROM sendings
GROUP BY day
