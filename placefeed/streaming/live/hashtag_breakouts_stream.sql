WITH adoptions AS (
    SELECT tag, author_id, min(event_time) AS adopted
    FROM post_tags
    WHERE author_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT tag, min(adopted) AS first_time, list(adopted ORDER BY adopted)[5] AS breakout_time,
    date_diff('second', first_time, breakout_time) AS seconds_to_breakout
FROM adoptions
GROUP BY tag
HAVING count(*) >= 5
