SELECT group_id, topic, partition_id, next_offset AS committed_offset
FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
