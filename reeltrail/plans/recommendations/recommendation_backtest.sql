WITH whole_log AS MATERIALIZED (SELECT * FROM interaction_log),
recommended AS (
    WITH interaction_log AS (SELECT * FROM whole_log WHERE run_label < '2025-04-08')
    SELECT * FROM (${recommended_by_neighbours})
),
later_fans AS (
    WITH interaction_log AS (SELECT * FROM whole_log WHERE run_label >= '2025-04-08')
    SELECT * FROM (${fan_pairs})
)
SELECT rank, count(*) AS recommendations, count(DISTINCT movie_id) AS movies,
    count(total_score) AS hits, hits / recommendations AS hit_rate
FROM recommended LEFT JOIN later_fans USING (user_id, movie_id)
GROUP BY rank
