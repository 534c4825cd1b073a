WITH RECURSIVE ratings AS MATERIALIZED (
    SELECT 'u' || user_id AS rater, 'm' || movie_id AS movie, movie_id, rating,
        avg(rating) OVER () AS mean
    FROM interaction_log
    WHERE event_type = 'rating_submit' AND rating BETWEEN 0 AND 5
        AND user_id IS NOT NULL AND movie_id IS NOT NULL
),
edges AS MATERIALIZED (
    SELECT rater AS origin, movie AS target, rating - mean AS excess FROM ratings
    UNION ALL
    SELECT movie, rater, rating - mean FROM ratings
),
-- Odd steps fit the movies and even steps the users, so step 19 is the movies' tenth fit.
biases AS (
    SELECT DISTINCT 0 AS step, rater AS node, CAST(0 AS DOUBLE) AS bias FROM ratings
    UNION ALL
    SELECT step + 1, target, sum(excess - bias) / (count(*) + 10)
    FROM biases JOIN edges ON origin = node
    WHERE step < 19
    GROUP BY step, target
)
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, mean + bias AS adjusted_rating
FROM ratings JOIN biases ON step = 19 AND node = movie
GROUP BY movie_id, mean, bias
