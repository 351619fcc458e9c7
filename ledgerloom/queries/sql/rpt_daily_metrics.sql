SELECT _imported_at::DATE AS metric_date, 'imported_raw' || entity AS metric_name, count(*)::DOUBLE AS metric_value,
       TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM raw_rows GROUP BY 1, 2
