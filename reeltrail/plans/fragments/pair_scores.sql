SELECT user_id, movie_id, ${total_score} AS total_score
FROM interaction_log
GROUP BY user_id, movie_id
