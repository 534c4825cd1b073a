WITH dates AS (SELECT DISTINCT left(run_label, 10) AS snapshot_date FROM activity_log)
SELECT snapshot_date, movie_category, event_type, count(event_type) AS event_count
FROM dates JOIN activity_log ON left(run_label, 10) <= snapshot_date
GROUP BY ALL
