SELECT coalesce(l.loan_type, 'Unknown') AS loan_type, coalesce(l.status, 'active') AS status, count(*) AS loan_count,
       coalesce(sum(principal), 0)::DOUBLE AS total_principal, coalesce(avg(principal), 0) AS avg_principal,
       coalesce(avg(interest_rate), 0) AS avg_interest_rate, coalesce(sum(outstanding), 0)::DOUBLE AS total_outstanding,
       TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM stgLoans l GROUP BY l.loan_type, l.status
