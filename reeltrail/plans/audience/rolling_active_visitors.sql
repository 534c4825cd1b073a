WITH days AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day,
        min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (${visits})
)
SELECT activity_date, count(*) FILTER (first_day = activity_date) AS new_visitors,
    count(*) FILTER (day = activity_date) AS daily_visitors,
    count(DISTINCT user_id) FILTER (day >= activity_date - 6) AS weekly_visitors,
    count(DISTINCT user_id) AS monthly_visitors
FROM (SELECT DISTINCT day AS activity_date FROM days)
JOIN days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
