SELECT partition_id, msg_offset, make_timestamp(epoch_us(sent.broker_time)) AS broker_time,
    count(*) OVER (PARTITION BY payload) AS copies,
    make_timestamp(max(epoch_us(sent.broker_time)) OVER (PARTITION BY payload)) AS last_broker_time
FROM interaction_topic sent
WHERE octet_length(payload) > 0
QUALIFY row_number() OVER (
    PARTITION BY payload ORDER BY sent.broker_time, partition_id, msg_offset) = 1
