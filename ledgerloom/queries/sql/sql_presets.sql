SELECT 'customer_segments' AS preset, segment AS label, count(*) AS row_count,
       NULL::DOUBLE AS total, NULL::DOUBLE AS mean
FROM stgCustomerProfiles GROUP BY segment
UNION ALL
SELECT 'account_balances', account_type, NULL, sum(balance), avg(balance) FROM stgAccountProducts GROUP BY account_type
UNION ALL
SELECT 'loan_totals', loan_type, count(*), sum(principal), NULL FROM stgLoans GROUP BY loan_type
