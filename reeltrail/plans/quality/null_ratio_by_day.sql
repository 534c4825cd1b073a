WITH days AS (
    SELECT left(run_label, 10) AS run_date, count(*) AS row_count, ${missing_counts}
    FROM activity_log
    GROUP BY run_date
)
SELECT run_date, column_name, row_count, null_count, null_count / row_count AS null_ratio
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (run_date, row_count))
    INTO NAME column_name VALUE null_count)
