WITH runs AS (
    SELECT DISTINCT kind, every,
        time_bucket(every, try_strptime(run_label, '%Y-%m-%d_%H-%M-%S') - INTERVAL 9 HOUR, origin)
            AS run_time,
        time_bucket(every, TIMESTAMP '2025-04-13 23:59:59.999999', origin) AS last_due
    FROM (
        SELECT 'activity' AS kind, run_label,
            INTERVAL 1 HOUR AS every, TIMESTAMP '2025-01-01 00:05:00' AS origin
        FROM activity_log
        UNION ALL
        SELECT 'interaction', run_label, INTERVAL 24 HOUR, TIMESTAMP '2025-01-01 16:00:00'
        FROM interaction_log
    )
)
SELECT kind, run_time + every AS first_missed,
    coalesce(lead(run_time) OVER later - every, last_due) AS last_missed,
    (epoch_us(last_missed) - epoch_us(run_time)) // epoch_us(every) AS missed_runs,
    lead(run_time) OVER later IS NULL AS ongoing
FROM runs
WHERE run_time <= last_due
WINDOW later AS (PARTITION BY kind ORDER BY run_time)
QUALIFY last_missed >= first_missed
