WITH owned AS (SELECT DISTINCT customer_id, account_id FROM stgAccountProducts)
SELECT customer_id, coalesce(a.n, 0) AS account_count, coalesce(a.total, 0)::DOUBLE AS total_balance,
       coalesce(l.n, 0) AS loan_count, coalesce(l.total, 0)::DOUBLE AS loan_outstanding,
       coalesce(c.n, 0) AS card_count, coalesce(c.total, 0)::DOUBLE AS credit_limit,
       coalesce(i.total, 0)::DOUBLE AS investment_value,
       coalesce(p.n, 0) AS pending_count, coalesce(p.total, 0)::DOUBLE AS pending_amount,
       coalesce(f.n, 0) AS failed_count
FROM (SELECT DISTINCT customer_id FROM stgCustomerProfiles WHERE customer_id IS NOT NULL)
LEFT JOIN (SELECT customer_id, count(DISTINCT account_id) AS n, sum(balance) AS total
           FROM stgAccountProducts GROUP BY ALL) a USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(outstanding) AS total
           FROM owned JOIN stgLoans USING (account_id) GROUP BY ALL) l USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(credit_limit) AS total
           FROM owned JOIN stgCreditCards USING (account_id) GROUP BY ALL) c USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(current_value) AS total
           FROM owned JOIN stgInvestments USING (account_id) GROUP BY ALL) i USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(amount) AS total
           FROM owned JOIN stgPendingTransactions USING (account_id) GROUP BY ALL) p USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n
           FROM owned JOIN stgFailedTransactions USING (account_id) GROUP BY ALL) f USING (customer_id)
