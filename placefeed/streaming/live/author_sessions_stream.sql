WITH marked AS (
    SELECT author_id, id, event_time, in_reply_to_status_id,
        event_time - lag(event_time) OVER (PARTITION BY author_id ORDER BY event_time, id) AS pause
    FROM posts
    WHERE author_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY author_id ORDER BY event_time, id) AS session_no
    FROM marked
)
SELECT author_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS posts, count(in_reply_to_status_id) AS replies
FROM numbered
GROUP BY author_id, session_no
