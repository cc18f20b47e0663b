SELECT day, sum(copies)::BIGINT AS rows_before, count(*) AS posts, min(id) AS first_id,
    max(id) AS last_id, timezone('UTC', max(received_at)) AS last_received
FROM posts JOIN (SELECT id, count(*) AS copies FROM post_archive GROUP BY id) USING (id)
GROUP BY day
