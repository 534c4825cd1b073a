SELECT
    CASE WHEN reason IS NULL THEN 'landed' WHEN object IS NULL THEN 'quarantined' ELSE 'recovered'
    END AS state,
    CASE WHEN object IS NULL THEN partition_id END AS partition_id,
    CASE WHEN object IS NULL THEN msg_offset END AS msg_offset,
    ${activity_values}
FROM (${checked_messages})
WHERE topic = 'activity'
