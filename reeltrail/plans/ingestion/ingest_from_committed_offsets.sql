SELECT partition_id, committed_offset AS resumed_from,
    count(*) - count(reason) AS landed, count(reason) AS rejected,
    max(msg_offset) + 1 AS new_position
FROM (${checked_messages})
LEFT JOIN (SELECT * FROM (${positions}) WHERE group_id = 'landing') USING (topic, partition_id)
WHERE topic = 'activity' AND (committed_offset IS NULL OR msg_offset >= committed_offset)
GROUP BY ALL
