SELECT partition_no, msg_offset, timezone('UTC', msg_time) AS msg_time, id
FROM topic_payloads
LEFT JOIN (
    SELECT * FROM group_positions WHERE group_name = 'serving' AND topic = 'tweets'
) USING (partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
