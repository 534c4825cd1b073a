SELECT date_trunc('hour', event_time) AS window_start, utm_campaign, ${activity_counts}
FROM (${timed_activity})
GROUP BY window_start, utm_campaign
