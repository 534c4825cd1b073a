WITH messages AS (${messages}),
positions AS (SELECT * FROM (${positions}) WHERE topic IN ('activity', 'interaction')),
watched AS (
    SELECT group_id, topic, partition_id FROM positions
    UNION
    SELECT group_id, topic, partition_id
    FROM (SELECT DISTINCT group_id, topic FROM positions) JOIN messages USING (topic)
)
SELECT group_id, topic, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= coalesce(committed_offset, msg_offset)) AS lag_messages,
    make_timestamp(min(epoch_us(broker_time))
        FILTER (msg_offset >= coalesce(committed_offset, msg_offset))) AS oldest_unread
FROM watched
LEFT JOIN positions USING (group_id, topic, partition_id)
LEFT JOIN messages USING (topic, partition_id)
GROUP BY group_id, topic, partition_id, committed_offset
