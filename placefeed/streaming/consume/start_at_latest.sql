SELECT partition_no, msg_offset, timezone('UTC', msg_time) AS msg_time, id
FROM topic_payloads AS record
WHERE msg_offset >= (
    SELECT min(msg_offset)
    FROM topic_records
    WHERE topic = 'tweets' AND partition_no = record.partition_no
        AND msg_time >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
)
