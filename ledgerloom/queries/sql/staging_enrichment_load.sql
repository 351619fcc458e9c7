WITH formats(entity, prefix, width) AS (
    VALUES ('CustomerProfiles', 'CUST', 6), ('AccountProducts', 'ACC', 8), ('Loans', 'LOAN', 6),
           ('CreditCards', 'CARD', 6), ('Investments', 'INV', 6), ('PendingTransactions', 'TXN', 8),
           ('FailedTransactions', 'FTXN', 7), ('Branches', 'BR', 3), ('Employees', 'EMP', 5), ('AtmLocations', 'ATM', 4)
), counts AS (
    SELECT entity, prefix, width, count(*) FILTER (first_seen < '2026-03-16') AS old,
           count(*) FILTER (last_seen >= '2026-03-16' AND entity <> 'CustomerProfiles') AS added,
           coalesce(max(CASE WHEN first_seen < '2026-03-16' AND length(digits) BETWEEN 1 AND 18
                             THEN digits::BIGINT END), 0) AS mark
    FROM (SELECT *, regexp_extract(substr(id, length(prefix) + 1), '^[0-9]+') AS digits
          FROM formats LEFT JOIN staged_rows USING (entity))
    GROUP BY ALL
), balances AS (
    SELECT coalesce(sum(balance) FILTER (is_old), 0) AS old, coalesce(sum(balance) FILTER (NOT is_old), 0) AS added
    FROM (SELECT DISTINCT * EXCLUDE (_imported_at, _source_file, _file_date), _imported_at < '2026-03-16' AS is_old
          FROM raw_account_products)
)
SELECT 'stg' || entity AS measure, old::DOUBLE AS value_before, (old + added)::DOUBLE AS value_after,
       added::DOUBLE AS change,
       CASE WHEN added > 0 THEN prefix || printf('%0' || width || 'd', mark + added) END AS last_id
FROM counts
UNION ALL
SELECT 'total_balance', old, old + added, added, NULL FROM balances
