WITH per_customer AS (
    SELECT c.customer_id, name, segment, created_date,
           (coalesce(sum(balance), 0) * 100)::HUGEINT AS deposits,
           (coalesce(sum(principal), 0) * 100)::HUGEINT AS loans,
           count(DISTINCT a.account_id) AS products
    FROM stgCustomerProfiles c
    LEFT JOIN stgAccountProducts a ON a.customer_id = c.customer_id AND a.balance > 0
    LEFT JOIN stgLoans l ON l.account_id = a.account_id
    GROUP BY ALL
)
SELECT segment, count(*) AS customers,
       (2 * sum(deposits) + count(*)) // (2 * count(*)) / 100 AS avg_deposits,
       (2 * sum(loans) + sign(sum(loans)) * count(*)) // (2 * count(*)) / 100 AS avg_loans,
       (20 * sum(products) + count(*)) // (2 * count(*)) / 10 AS avg_products
FROM per_customer GROUP BY segment
ORDER BY avg_deposits DESC, segment NULLS FIRST
