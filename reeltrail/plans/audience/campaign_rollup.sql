SELECT CAST(4 - bit_count(grouping(utm_campaign, utm_source, utm_medium, utm_content)) AS INT)
        AS depth,
    utm_campaign, utm_source, utm_medium, utm_content, ${activity_counts},
    count(DISTINCT user_id) AS visitors
FROM activity_log
GROUP BY ROLLUP (utm_campaign, utm_source, utm_medium, utm_content)
