WITH positions AS (
    SELECT group_id, topic, partition_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
        max(next_offset) AS to_offset
    FROM offset_commits
    GROUP BY ALL
)
SELECT group_id, topic, partition_id, committed_at,
    lag(to_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY committed_at)
        AS from_offset,
    to_offset
FROM positions
QUALIFY to_offset < from_offset
