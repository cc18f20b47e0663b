SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
    count(*) AS records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes,
    timezone('UTC', arg_max(msg_time, msg_offset)) AS last_time
FROM topic_records
GROUP BY topic, partition_no
