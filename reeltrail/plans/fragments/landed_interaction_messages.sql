SELECT
    try_cast(object ->> 'user_id' AS BIGINT) AS user_id,
    nullif(object ->> 'movie_id', '') AS movie_id,
    nullif(object ->> 'timestamp', '') AS timestamp,
    nullif(object ->> 'event_type', '') AS event_type,
    nullif(object ->> 'movie_category', '') AS movie_category,
    nullif(object ->> 'page', '') AS page,
    try_cast(object ->> 'rating' AS INT) AS rating,
    try_cast(object ->> 'review' AS INT) AS review,
    try_cast(object ->> 'liked' AS INT) AS liked
FROM (${checked_messages})
WHERE topic = 'interaction' AND reason IS NULL
