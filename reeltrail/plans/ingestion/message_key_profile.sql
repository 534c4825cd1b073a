WITH objects AS (
    SELECT topic, object, count(*) OVER (PARTITION BY topic) AS total
    FROM (${checked_messages}) WHERE object IS NOT NULL
),
keys AS (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM objects)
SELECT topic, json_key,
    list_contains(
        CASE topic WHEN 'activity' THEN ${activity_columns} ELSE ${interaction_columns} END,
        json_key) AS expected,
    count(*) FILTER (json_type(object, '/' || json_key) <> 'NULL') AS with_value,
    count(*) FILTER (json_type(object, '/' || json_key) = 'NULL') AS with_null,
    max(total) - count(*) AS absent
FROM keys
GROUP BY topic, json_key
