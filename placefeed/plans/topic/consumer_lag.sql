SELECT group_name, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
    timezone('UTC', min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset))
        AS oldest_unread
FROM topic_records
JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) USING (topic)
LEFT JOIN group_positions USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset
