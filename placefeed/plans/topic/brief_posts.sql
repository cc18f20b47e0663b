SELECT event_time, screen_name, text, id
FROM topic_payloads
WHERE id IS NOT NULL
