SELECT transaction_id, amount::DOUBLE AS amount, status, created_date
FROM stgPendingTransactions
ORDER BY created_date DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
