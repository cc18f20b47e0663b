SELECT group_name, topic, partition_no, timezone('UTC', moment) AS committed_at,
    lag(reached) OVER (PARTITION BY group_name, topic, partition_no ORDER BY moment) AS from_offset,
    reached AS to_offset, from_offset - reached AS offsets_back
FROM (
    SELECT group_name, topic, partition_no, committed_at AS moment, max(next_offset) AS reached
    FROM offset_commits
    GROUP BY ALL
)
QUALIFY offsets_back > 0
