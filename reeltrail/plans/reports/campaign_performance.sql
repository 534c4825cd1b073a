SELECT utm_campaign, utm_source, utm_medium, count(event_type) AS campaign_click_count
FROM activity_log
GROUP BY ALL
ORDER BY campaign_click_count DESC
