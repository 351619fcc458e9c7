SELECT coalesce(l.loan_type, 'Unknown') AS loan_type, count(*) AS loan_count,
       coalesce(sum(l.principal), 0)::DOUBLE AS principal
FROM stgLoans l GROUP BY 1
