SELECT transaction_id, amount::DOUBLE AS amount, error_code, error_message
FROM stgFailedTransactions
ORDER BY attempted_date DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
LIMIT 10
