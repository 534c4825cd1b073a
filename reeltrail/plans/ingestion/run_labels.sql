WITH runs AS (
    SELECT topic, make_timestamp(epoch_us(broker_time)) AS arrived,
        CASE topic
            WHEN 'activity'
                THEN date_trunc('hour', arrived - INTERVAL 5 MINUTE) + INTERVAL 65 MINUTE
            ELSE date_trunc('day', arrived - INTERVAL 16 HOUR) + INTERVAL 40 HOUR
        END AS run_time
    FROM (${messages})
)
SELECT topic, run_time, strftime(run_time + INTERVAL 9 HOUR, '%Y-%m-%d_%H-%M-%S') AS run_label,
    CAST(run_time + INTERVAL 9 HOUR AS DATE) AS snapshot_date, count(*) AS messages
FROM runs
GROUP BY topic, run_time
