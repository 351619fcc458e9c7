SELECT started_at::DATE AS log_date, operation, count(*) AS operation_count, sum(rows_affected)::BIGINT AS total_rows
FROM etl_log GROUP BY ALL
ORDER BY log_date DESC NULLS LAST, operation
