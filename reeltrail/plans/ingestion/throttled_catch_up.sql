WITH backlog AS (
    SELECT partition_id, msg_offset, reason,
        row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS place,
        count(*) OVER (PARTITION BY partition_id) AS size
    FROM (${checked_messages})
    LEFT JOIN (SELECT * FROM (${positions}) WHERE group_id = 'landing') USING (topic, partition_id)
    WHERE topic = 'interaction' AND (committed_offset IS NULL OR msg_offset >= committed_offset)
)
SELECT CAST((place - 1) // (SELECT (max(size) + 4) // 5 FROM backlog) + 1 AS INT) AS run,
    partition_id, count(*) - count(reason) AS landed, count(reason) AS rejected,
    max(msg_offset) + 1 AS new_position, min(size - place) AS remaining
FROM backlog
GROUP BY ALL
