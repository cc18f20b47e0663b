WITH ends AS (
    SELECT partition_no, max(msg_offset) + 1 AS final_offset,
        min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-03-08 12:00:00+00') AS opened,
        min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-03-08 12:01:40+00') AS closed
    FROM topic_payloads
    GROUP BY partition_no
)
SELECT partition_no,
    coalesce(opened, final_offset) AS start_offset,
    coalesce(closed, final_offset) AS committed_offset,
    final_offset,
    count(*) FILTER (msg_offset >= opened AND msg_offset < coalesce(closed, final_offset)) AS shown,
    count(*) FILTER (msg_offset >= closed) AS resumed
FROM topic_payloads JOIN ends USING (partition_no)
GROUP BY partition_no, opened, closed, final_offset
