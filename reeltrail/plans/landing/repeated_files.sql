WITH records AS (
    SELECT kind, modified_at, file_name,
        unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM (
        SELECT 'activity' AS kind, * FROM activity_files
        UNION ALL
        SELECT 'interaction', * FROM interaction_files
    )
),
uploads AS (
    SELECT *, rank() OVER (PARTITION BY kind, record ORDER BY modified_at, file_name) AS upload
    FROM records
)
SELECT kind, file_name, count(*) AS records, count(*) FILTER (upload > 1) AS repeated_records
FROM uploads
GROUP BY kind, file_name
HAVING repeated_records > 0
