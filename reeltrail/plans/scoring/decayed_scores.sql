SELECT user_id, movie_id,
    sum(points * pow(0.5, (epoch_us(TIMESTAMP '2025-04-13 16:00:00') - epoch_us(event_time))
        // epoch_us(INTERVAL 168 HOUR))) AS decayed_score,
    max(event_time) AS last_event
FROM (${timed_interactions})
WHERE movie_id IS NOT NULL AND event_time <= TIMESTAMP '2025-04-13 16:00:00'
GROUP BY user_id, movie_id
