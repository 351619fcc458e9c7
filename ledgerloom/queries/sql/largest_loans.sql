SELECT loan_id, loan_type, principal::DOUBLE AS principal, interest_rate::DOUBLE AS interest_rate, term_months,
       outstanding::DOUBLE AS outstanding, status
FROM stgLoans
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST, 7 NULLS FIRST
LIMIT 100
