SELECT topic, partition_no,
    lag(msg_offset) OVER in_order + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
    timezone('UTC', lag(msg_time) OVER in_order) AS time_before,
    timezone('UTC', msg_time) AS time_after
FROM topic_records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
