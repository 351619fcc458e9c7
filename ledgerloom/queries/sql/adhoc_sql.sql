SELECT 'System' AS layer, count(*) AS row_count, NULL::DOUBLE AS principal FROM etl_log WHERE table_name = 'rawLoans'
UNION ALL SELECT 'Raw', count(*), sum(principal) FROM raw_loans
UNION ALL SELECT 'Staging', count(*), sum(principal) FROM stgLoans
UNION ALL SELECT 'Report', count(*), sum(total)
          FROM (SELECT coalesce(sum(principal), 0) AS total FROM stgLoans GROUP BY loan_type, status)
