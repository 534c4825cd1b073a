WITH opinions AS (
    SELECT *, event_type = 'like_click' AND liked IN (0, 1) AS is_like,
        event_type = 'rating_submit' AND rating BETWEEN 0 AND 5 AS is_rating
    FROM (${timed_interactions})
    WHERE movie_id IS NOT NULL
)
SELECT user_id, movie_id,
    last(liked ORDER BY event_time, liked) FILTER (is_like) AS liked,
    max(event_time) FILTER (is_like) AS liked_at,
    last(rating ORDER BY event_time, rating) FILTER (is_rating) AS rating,
    max(event_time) FILTER (is_rating) AS rated_at
FROM opinions
WHERE is_like OR is_rating
GROUP BY user_id, movie_id
