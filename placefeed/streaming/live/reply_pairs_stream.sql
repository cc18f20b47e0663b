SELECT reply.id AS reply_id, parent.id AS parent_id, reply.event_time AS reply_time,
    date_diff('second', parent.event_time, reply.event_time) AS delay_seconds,
    reply.author_id = parent.author_id AS same_author
FROM posts AS reply
JOIN posts AS parent ON parent.id = reply.in_reply_to_status_id AND parent.id <> reply.id
WHERE delay_seconds BETWEEN 0 AND 3600
