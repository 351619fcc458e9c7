SELECT loan_type, status, loan_count, total_principal,
       (2 * rates + sign(rates) * n) // (2 * n) / 100 AS avg_interest_rate, total_outstanding
FROM (SELECT loan_type, status, count(*) AS loan_count, sum(principal)::DOUBLE AS total_principal,
             (sum(interest_rate) * 100)::HUGEINT AS rates, nullif(count(interest_rate), 0) AS n,
             sum(outstanding)::DOUBLE AS total_outstanding
      FROM stgLoans GROUP BY loan_type, status)
ORDER BY loan_type NULLS FIRST, status NULLS FIRST
