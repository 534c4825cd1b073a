SELECT topic, partition_id, msg_offset, reason, CAST(octet_length(payload) AS INT) AS payload_bytes
FROM (${checked_messages})
WHERE reason IS NOT NULL
