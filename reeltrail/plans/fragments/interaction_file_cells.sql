SELECT file_name, unnest(lines[2:]) AS cells
FROM (SELECT file_name, ${csv_rows} AS lines FROM interaction_files)
WHERE lines[1] = ${interaction_columns}
