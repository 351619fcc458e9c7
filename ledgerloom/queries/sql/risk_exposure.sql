SELECT risk_rating, customer_count, loan_count, total_exposure,
       (2 * rates + sign(rates) * n) // (2 * n) / 100 AS avg_rate
FROM (SELECT risk_rating, count(DISTINCT customer_id) AS customer_count, count(DISTINCT loan_id) AS loan_count,
             sum(principal)::DOUBLE AS total_exposure,
             (sum(interest_rate) * 100)::HUGEINT AS rates, nullif(count(interest_rate), 0) AS n
      FROM stgCustomerProfiles LEFT JOIN stgAccountProducts USING (customer_id) LEFT JOIN stgLoans USING (account_id)
      GROUP BY risk_rating)
ORDER BY list_position(['high', 'medium', 'low'], risk_rating) NULLS LAST, risk_rating NULLS FIRST
