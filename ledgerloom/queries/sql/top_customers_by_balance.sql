SELECT customer_id, name, segment, count(account_id) AS account_count, sum(balance)::DOUBLE AS total_balance
FROM stgCustomerProfiles JOIN stgAccountProducts USING (customer_id)
GROUP BY ALL
ORDER BY total_balance DESC NULLS LAST, customer_id, name NULLS FIRST, segment NULLS FIRST
LIMIT 10
