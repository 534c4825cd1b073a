WITH landed AS (SELECT * FROM activity_log)
${report_table}
