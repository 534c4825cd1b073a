SELECT file_name, left(file_name, 19) AS run_label, CAST(strlen(body) AS BIGINT) AS size_bytes
FROM interaction_files
WHERE file_name GLOB '2025-04-21_*.csv'
