WITH counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events
    FROM (${timed_activity})
    GROUP BY ALL
),
grid AS (SELECT DISTINCT date_trunc('day', hour_start) + to_hours(unnest(range(24))) AS hour_start
    FROM counts),
lagged AS (SELECT hour_start, unnest(range(8)) AS days FROM grid),
compared AS (
    SELECT lagged.hour_start, max(coalesce(events, 0)) FILTER (days = 0) AS events,
        quantile_disc(coalesce(counts.events, 0), 0.5) FILTER (days > 0) AS baseline
    FROM lagged LEFT JOIN counts ON counts.hour_start = lagged.hour_start - to_days(days)
    GROUP BY lagged.hour_start
)
SELECT *,
    CASE WHEN baseline = 0 THEN 'no_baseline'
        WHEN events > 3 * baseline THEN 'spike'
        WHEN 3 * events < baseline THEN 'drop'
        ELSE 'ok'
    END AS alert
FROM compared
