SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_score DESC, movie_id) AS INT)
        AS rank,
    movie_id, total_score
FROM (${fan_pairs})
QUALIFY rank <= 10
