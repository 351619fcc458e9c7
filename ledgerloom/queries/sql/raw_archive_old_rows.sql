SELECT 'raw' || entity AS table_name,
       count(*) FILTER (is_old) AS archived_rows, count(*) FILTER (NOT is_old) AS kept_rows,
       max(_imported_at) FILTER (is_old) AS newest_archived, min(_imported_at) FILTER (NOT is_old) AS oldest_kept
FROM entities LEFT JOIN (SELECT *, _imported_at < '2026-03-16' AS is_old FROM raw_rows) USING (entity)
GROUP BY entity
