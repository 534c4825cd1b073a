WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (${visits})
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since,
    count(*) AS active_visitors, cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
