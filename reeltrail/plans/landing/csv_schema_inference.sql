WITH columns AS (
    SELECT DISTINCT left(file_name, 10) AS run_date, unnest(${interaction_columns}) AS column_name,
        CAST(unnest(range(1, 10)) AS INT) AS position
    FROM interaction_files
    WHERE (${csv_rows})[1] = ${interaction_columns}
),
cells AS (
    SELECT left(file_name, 10) AS run_date, generate_subscripts(cells, 1) AS position,
        nullif(unnest(cells), '') AS timestamp
    FROM (${interaction_file_cells})
),
tested AS (
    SELECT run_date, position, count(*) AS filled_cells,
        bool_and(regexp_full_match(timestamp, '[+-]?\d+')) AS whole,
        bool_and(try_cast(timestamp AS INT) IS NOT NULL) AS narrow,
        bool_and(try_cast(timestamp AS BIGINT) IS NOT NULL) AS wide,
        bool_and(regexp_full_match(timestamp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS number,
        bool_and(${event_time} IS NOT NULL) AS readable
    FROM cells
    WHERE timestamp IS NOT NULL
    GROUP BY run_date, position
)
SELECT run_date, column_name, CAST(position AS INT) AS position,
    CASE WHEN whole AND narrow THEN 'int'
        WHEN whole AND wide THEN 'bigint'
        WHEN number THEN 'double'
        WHEN readable THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    coalesce(filled_cells, 0) AS filled_cells
FROM columns LEFT JOIN tested USING (run_date, position)
