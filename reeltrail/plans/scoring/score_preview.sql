SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST) AS INT)
        AS position, *
FROM (${pair_scores})
QUALIFY position <= 20
