SELECT report, column_name, movie_category, hour, event_type,
    utm_campaign, utm_source, utm_medium, n
FROM (${stacked_reports})
