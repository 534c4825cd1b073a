SELECT ${activity_values}
FROM (${checked_messages})
WHERE topic = 'activity' AND reason IS NULL
