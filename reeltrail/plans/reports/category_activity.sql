SELECT movie_category, event_type, count(event_type) AS event_count
FROM activity_log
GROUP BY ALL
ORDER BY event_count DESC
