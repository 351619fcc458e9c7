SELECT loan_id, loan_type, l.principal::DOUBLE AS principal,
       (sum(l.principal) OVER (PARTITION BY loan_type ORDER BY loan_id NULLS FIRST))::DOUBLE AS running_total
FROM stgLoans l
ORDER BY loan_type NULLS FIRST, loan_id NULLS FIRST, principal NULLS FIRST
