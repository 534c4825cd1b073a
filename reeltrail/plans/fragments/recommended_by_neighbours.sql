WITH neighbours AS (
    SELECT * FROM (${movie_overlaps})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY shared_fans DESC, other_id) <= 20
),
candidates AS (
    SELECT user_id, other_id AS movie_id, CAST(sum(shared_fans) AS BIGINT) AS strength
    FROM (${fan_pairs}) JOIN neighbours USING (movie_id)
    GROUP BY user_id, other_id
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, movie_id) AS INT) AS rank,
    movie_id, strength
FROM candidates ANTI JOIN interaction_log USING (user_id, movie_id)
QUALIFY rank <= 10
