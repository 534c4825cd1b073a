-- The null profile and the three reports over the activity events in "landed".
SELECT 'nulls' AS report, column_name, n
FROM (UNPIVOT (SELECT ${missing_counts} FROM landed) ON COLUMNS(*) INTO NAME column_name VALUE n)
UNION ALL BY NAME
SELECT 'category' AS report, movie_category, event_type, count(event_type) AS n
FROM landed GROUP BY ALL
UNION ALL BY NAME
SELECT 'hourly' AS report, CAST(hour(${event_time}) AS INT) AS hour, event_type,
    count(event_type) AS n
FROM landed GROUP BY ALL
UNION ALL BY NAME
SELECT 'campaign' AS report, utm_campaign, utm_source, utm_medium, count(event_type) AS n
FROM landed GROUP BY ALL
