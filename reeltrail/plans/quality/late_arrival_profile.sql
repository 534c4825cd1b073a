WITH delays AS (
    SELECT kind, left(run_label, 10) AS run_date,
        epoch_us(try_strptime(run_label, '%Y-%m-%d_%H-%M-%S') - INTERVAL 9 HOUR)
            - epoch_us(${event_time}) AS delay
    FROM (
        SELECT 'activity' AS kind, timestamp, run_label FROM activity_log
        UNION ALL
        SELECT 'interaction', timestamp, run_label FROM interaction_log
    )
)
SELECT kind, run_date,
    CASE WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'ahead'
        WHEN delay <= epoch_us(INTERVAL 1 HOUR) THEN 'hour'
        WHEN delay <= epoch_us(INTERVAL 24 HOUR) THEN 'day'
        WHEN delay <= epoch_us(INTERVAL 168 HOUR) THEN 'week'
        ELSE 'older'
    END AS bucket,
    count(*) AS events, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays
GROUP BY ALL
