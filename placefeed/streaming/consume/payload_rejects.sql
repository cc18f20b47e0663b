SELECT partition_no, msg_offset,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'not_a_post'
        ELSE 'bad_time'
    END AS reason,
    octet_length(msg_value)::INTEGER AS size
FROM topic_payloads
WHERE id IS NULL OR event_time IS NULL
