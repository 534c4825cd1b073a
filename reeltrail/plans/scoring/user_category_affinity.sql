WITH categories AS (
    SELECT user_id, movie_category, CAST(sum(${points}) AS BIGINT) AS points, count(*) AS events,
        count(DISTINCT movie_id) AS movies
    FROM interaction_log
    WHERE user_id IS NOT NULL AND movie_category IS NOT NULL
    GROUP BY user_id, movie_category
)
SELECT *, events / sum(events) OVER (PARTITION BY user_id) AS event_share,
    row_number() OVER (PARTITION BY user_id ORDER BY points DESC, movie_category) = 1 AS favourite
FROM categories
