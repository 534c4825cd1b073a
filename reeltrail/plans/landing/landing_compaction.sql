WITH records AS (
    SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS cells
    FROM (SELECT file_name, ${csv_rows} AS lines FROM activity_files)
),
named AS (
    SELECT file_name,
        nullif(cells[list_position(header, 'user_id')], '') AS user_id,
        nullif(cells[list_position(header, 'movie_id')], '') AS movie_id,
        nullif(cells[list_position(header, 'timestamp')], '') AS timestamp,
        nullif(cells[list_position(header, 'event_type')], '') AS event_type,
        nullif(cells[list_position(header, 'page')], '') AS page,
        nullif(cells[list_position(header, 'movie_category')], '') AS movie_category,
        nullif(cells[list_position(header, 'utm_source')], '') AS utm_source,
        nullif(cells[list_position(header, 'utm_medium')], '') AS utm_medium,
        nullif(cells[list_position(header, 'utm_campaign')], '') AS utm_campaign,
        nullif(cells[list_position(header, 'utm_content')], '') AS utm_content
    FROM records
)
SELECT user_id, movie_id, ${event_time} AS event_time, event_type, page, movie_category,
    utm_source, utm_medium, utm_campaign, utm_content, CAST(event_time AS DATE) AS event_date,
    file_name
FROM named
