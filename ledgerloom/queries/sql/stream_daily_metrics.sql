SELECT _imported_at::DATE AS metric_date, 'imported_raw' || entity AS metric_name, count(*)::DOUBLE AS metric_value
FROM raw_rows GROUP BY 1, 2
