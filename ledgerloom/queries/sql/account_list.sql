SELECT account_id, customer_id, account_type, balance::DOUBLE AS balance, currency, status
FROM stgAccountProducts
WHERE account_type IN ('checking', 'savings') AND status IN ('active', 'dormant')
ORDER BY balance DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3, 5 NULLS FIRST, 6
LIMIT 100
