SELECT * FROM (${pair_scores})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND total_score > 0
