SELECT id, event_time, timezone('UTC', received_at) AS received_at, author_id, text
FROM posts
