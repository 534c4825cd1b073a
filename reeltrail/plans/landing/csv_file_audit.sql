WITH files AS (
    SELECT 'activity' AS kind, file_name, ${csv_rows} AS lines, ${activity_columns} AS wanted
    FROM activity_files
    UNION ALL
    SELECT 'interaction', file_name, ${csv_rows}, ${interaction_columns} FROM interaction_files
),
counted AS (
    SELECT *, len(lines[2:]) AS records,
        len(list_filter(lines, lambda line: len(line) <> len(lines[1]))) AS ragged_records
    FROM files
)
SELECT kind, file_name,
    CASE WHEN len(lines) = 0 THEN 'empty'
        WHEN lines[1] <> wanted THEN 'wrong_header'
        WHEN records = 0 THEN 'header_only'
        WHEN ragged_records > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    records, ragged_records
FROM counted
