WITH RECURSIVE fans AS MATERIALIZED (${fan_pairs}),
edges AS MATERIALIZED (
    SELECT origin, target, total_score / sum(total_score) OVER (PARTITION BY origin) AS share
    FROM (
        SELECT 'u' || user_id AS origin, 'm' || movie_id AS target, total_score FROM fans
        UNION ALL
        SELECT 'm' || movie_id, 'u' || user_id, total_score FROM fans
    )
),
size AS (SELECT count(DISTINCT origin) AS nodes FROM edges),
ranks AS (
    SELECT DISTINCT 0 AS step, origin AS node, nodes, 1 / nodes AS value FROM edges, size
    UNION ALL
    SELECT step + 1, target, nodes, 0.15 / nodes + 0.85 * sum(value * share)
    FROM ranks JOIN edges ON origin = node
    WHERE step < 20
    GROUP BY step, target, nodes
)
SELECT movie_id, count(*) AS fans, value AS graph_rank
FROM fans JOIN ranks ON step = 20 AND node = 'm' || movie_id
GROUP BY movie_id, value
