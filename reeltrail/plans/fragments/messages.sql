SELECT 'activity' AS topic, * FROM activity_topic
UNION ALL
SELECT 'interaction' AS topic, * FROM interaction_topic
