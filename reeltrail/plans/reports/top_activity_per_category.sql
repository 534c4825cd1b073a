SELECT movie_category, event_type, count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY movie_category) AS share
FROM activity_log
WHERE event_type IS NOT NULL
GROUP BY movie_category, event_type
QUALIFY rank() OVER (PARTITION BY movie_category ORDER BY count(*) DESC) = 1
