WITH RECURSIVE links AS MATERIALIZED (
    SELECT movie_id, other_id FROM (${movie_overlaps})
    WHERE shared_fans >= 2
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) = 1
),
edges AS (SELECT * FROM links UNION SELECT other_id, movie_id FROM links),
reach AS (
    SELECT DISTINCT movie_id, movie_id AS reached FROM (${fan_pairs})
    UNION
    SELECT reach.movie_id, other_id FROM reach JOIN edges ON edges.movie_id = reached
)
SELECT movie_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY movie_id
