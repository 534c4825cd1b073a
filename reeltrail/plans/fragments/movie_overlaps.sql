WITH fans AS (${fan_pairs}),
sizes AS (SELECT movie_id, count(*) AS fans FROM fans GROUP BY movie_id),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_fans
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
)
SELECT shared.*, shared_fans / (a.fans + b.fans - shared_fans) AS similarity
FROM shared
JOIN sizes a ON a.movie_id = shared.movie_id
JOIN sizes b ON b.movie_id = shared.other_id
