SELECT * EXCLUDE (_source_file, _file_date) REPLACE (amount::DOUBLE AS amount)
FROM raw_pending_transactions p
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _imported_at, account_id NULLS FIRST, p.amount NULLS FIRST, currency NULLS FIRST,
             transaction_type NULLS FIRST, description NULLS FIRST, status NULLS FIRST, created_date NULLS FIRST,
             expected_clear NULLS FIRST) = 1
