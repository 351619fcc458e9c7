WITH per_customer AS (
    SELECT customer_id, name, segment, risk_rating, coalesce(sum(balance), 0) AS balance, count(account_id) AS accounts
    FROM stgCustomerProfiles LEFT JOIN stgAccountProducts USING (customer_id) GROUP BY ALL
), per_segment AS (
    SELECT segment, count(*) AS n, (sum(balance) * 100)::HUGEINT AS cents, sum(accounts)::BIGINT AS total_accounts
    FROM per_customer GROUP BY ALL
)
SELECT segment, n AS customer_count, (2 * cents + sign(cents) * n) // (2 * n) / 100 AS avg_balance, total_accounts
FROM per_segment
ORDER BY avg_balance DESC, segment NULLS FIRST
