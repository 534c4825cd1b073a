WITH files AS (
    SELECT kind, file_name, ${csv_rows} AS lines
    FROM (
        SELECT 'activity' AS kind, * FROM activity_files
        UNION ALL
        SELECT 'interaction', * FROM interaction_files
    )
),
headers AS (
    SELECT kind, lines[1] AS header FROM files WHERE len(lines) > 0
    GROUP BY kind, header
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, min(file_name)) = 1
),
columns AS (
    SELECT kind, CAST(generate_subscripts(header, 1) AS INT) AS position, unnest(header) AS column_name
    FROM headers
),
records AS (
    SELECT kind, unnest(lines[2:]) AS record FROM files JOIN headers USING (kind) WHERE lines[1] = header
),
cells AS (
    SELECT *, ${event_time} AS instant
    FROM (SELECT columns.*, record, nullif(record[position], '') AS timestamp FROM columns LEFT JOIN records USING (kind))
),
tested AS (
    SELECT kind, position, column_name, count(record) AS row_count, count(timestamp) AS filled,
        bool_and(regexp_full_match(timestamp, '[+-]?\d+')) AS whole,
        count(try_cast(timestamp AS INT)) AS narrow,
        count(try_cast(timestamp AS BIGINT)) AS wide,
        bool_and(regexp_full_match(timestamp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS number,
        count(instant) AS readable,
        count(DISTINCT try_cast(timestamp AS BIGINT)) AS integers,
        count(DISTINCT try_cast(timestamp AS DOUBLE)) AS doubles,
        count(DISTINCT instant) AS instants,
        count(DISTINCT timestamp) AS texts,
        sum(try_cast(timestamp AS DOUBLE)) AS total
    FROM cells
    GROUP BY kind, position, column_name
)
SELECT kind, position, column_name,
    CASE WHEN whole AND narrow = filled THEN 'int'
        WHEN whole AND wide = filled THEN 'bigint'
        WHEN number THEN 'double'
        WHEN filled > 0 AND readable = filled THEN 'timestamp'
        ELSE 'string'
    END AS stored_type,
    row_count, row_count - filled AS null_count,
    CASE stored_type WHEN 'string' THEN texts WHEN 'timestamp' THEN instants WHEN 'double' THEN doubles
        ELSE integers
    END AS distinct_values,
    CASE WHEN number THEN total END AS value_sum
FROM tested
