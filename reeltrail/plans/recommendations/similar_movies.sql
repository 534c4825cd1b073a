SELECT movie_id,
    CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS INT)
        AS rank,
    other_id AS similar_movie_id, shared_fans, similarity
FROM (${movie_overlaps})
WHERE shared_fans >= 2
QUALIFY rank <= 10
