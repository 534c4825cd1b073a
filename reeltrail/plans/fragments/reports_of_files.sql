WITH records AS (
    SELECT unnest(lines[2:]) AS cells
    FROM (SELECT ${csv_rows} AS lines FROM activity_files)
    WHERE lines[1] = ${activity_columns}
),
landed AS (
    SELECT
        nullif(cells[1], '') AS user_id,
        nullif(cells[2], '') AS movie_id,
        nullif(cells[3], '') AS timestamp,
        nullif(cells[4], '') AS event_type,
        nullif(cells[5], '') AS page,
        nullif(cells[6], '') AS movie_category,
        nullif(cells[7], '') AS utm_source,
        nullif(cells[8], '') AS utm_medium,
        nullif(cells[9], '') AS utm_campaign,
        nullif(cells[10], '') AS utm_content
    FROM records
)
${report_table}
