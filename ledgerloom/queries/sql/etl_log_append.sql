WITH steps(operation, table_name, rows_affected, message, started_at) AS (
    SELECT 'csv_import', 'raw' || entity, count(*), 'Imported from ' || _source_file, _imported_at
    FROM raw_rows GROUP BY entity, _source_file, _imported_at
    UNION ALL
    SELECT 'raw_to_stg', 'stg' || entity, count(*), 'From raw' || entity, TIMESTAMP '2026-03-27 09:00:00'
    FROM staged_rows GROUP BY entity
)
SELECT (SELECT coalesce(max(id), 0) FROM etl_log) + row_number() OVER (ORDER BY started_at, table_name, message) AS id,
       operation, table_name, rows_affected, 'success' AS status, message, started_at, started_at AS completed_at
FROM steps
