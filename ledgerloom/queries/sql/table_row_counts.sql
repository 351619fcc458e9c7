WITH sizes(table_name, layer, row_count) AS (
    SELECT 'raw' || entity, 'Raw', count(_imported_at) FROM entities LEFT JOIN raw_rows USING (entity) GROUP BY entity
    UNION ALL SELECT 'stg' || entity, 'Staging', count(first_seen)
              FROM entities LEFT JOIN staged_rows USING (entity) GROUP BY entity
    UNION ALL SELECT 'rptCustomerSummary', 'Report', count(DISTINCT (segment, risk_rating, status))
              FROM raw_customer_profiles
    UNION ALL SELECT '_etl_log', 'System', count(*) FROM etl_log
)
SELECT *, count(*) OVER (PARTITION BY layer) AS layer_tables,
       (sum(row_count) OVER (PARTITION BY layer))::BIGINT AS layer_rows, count(*) OVER () AS total_tables
FROM sizes
ORDER BY table_name
