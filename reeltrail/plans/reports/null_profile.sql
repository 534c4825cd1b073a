SELECT ${missing_counts} FROM activity_log
