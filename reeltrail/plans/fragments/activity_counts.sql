count(event_type) AS events,
count(*) FILTER (event_type = 'ad_click') AS ad_clicks,
count(*) FILTER (event_type = 'play_start') AS play_starts,
count(*) FILTER (event_type = 'play_complete') AS play_completes
