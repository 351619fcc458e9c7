WITH seen AS (
    SELECT entity, count(*) FILTER (_imported_at < '2026-03-16') AS early, count(_imported_at) AS everything
    FROM entities LEFT JOIN raw_rows USING (entity) GROUP BY entity
), landings AS (
    SELECT entity, id, first_seen < '2026-03-16' AS in_first,
           id IS NULL OR min(first_seen) OVER (PARTITION BY entity, id) >= '2026-03-16' AS in_second
    FROM staged_rows
), inserted AS (
    SELECT entity, count(*) FILTER (in_first) AS first_rows, count(*) FILTER (in_first AND id IS NULL) AS first_nulls,
           count(*) FILTER (in_second) AS second_rows, count(*) FILTER (in_second AND id IS NULL) AS second_nulls
    FROM entities LEFT JOIN landings USING (entity) GROUP BY entity
), runs(run, entity, seen_rows, rows_before, rows_inserted, null_key_rows) AS (
    SELECT 1, entity, early, 0, first_rows, first_nulls FROM seen JOIN inserted USING (entity)
    UNION ALL
    SELECT 2, entity, everything, first_rows, second_rows, second_nulls FROM seen JOIN inserted USING (entity)
)
SELECT run, 'stg' || entity AS stg_table, CASE WHEN seen_rows = 0 THEN 'empty' ELSE 'success' END AS status,
       seen_rows AS raw_rows, rows_before, rows_inserted, rows_before + rows_inserted AS rows_after, null_key_rows
FROM runs
