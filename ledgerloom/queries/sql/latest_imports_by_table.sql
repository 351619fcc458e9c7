SELECT table_name, max(completed_at) AS last_import, sum(rows_affected)::BIGINT AS total_rows_imported
FROM etl_log WHERE operation = 'csv_import' GROUP BY ALL
ORDER BY last_import DESC NULLS LAST, table_name NULLS FIRST
