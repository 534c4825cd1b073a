WITH movies AS (
    SELECT movie_category, movie_id, CAST(sum(${points}) AS BIGINT) AS points,
        count(DISTINCT user_id) AS users,
        avg(rating) FILTER (event_type = 'rating_submit' AND rating BETWEEN 0 AND 5) AS mean_rating
    FROM interaction_log
    WHERE movie_category IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY movie_category, movie_id
)
SELECT movie_category,
    CAST(row_number() OVER (PARTITION BY movie_category ORDER BY points DESC, movie_id) AS INT)
        AS rank,
    movie_id, points, users, mean_rating
FROM movies
QUALIFY rank <= 10
