WITH mark AS (
    SELECT coalesce(max(CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END), 0) AS mark
    FROM (SELECT regexp_extract(substr(transaction_id, 4), '^[0-9]+') AS digits
          FROM raw_pending_transactions WHERE _imported_at < '2026-03-16')
), fresh AS (
    SELECT DISTINCT * EXCLUDE (_imported_at, _source_file, _file_date)
    FROM raw_pending_transactions WHERE _imported_at >= '2026-03-16'
)
SELECT printf('TXN%08d', (SELECT mark FROM mark) + row_number() OVER (
           ORDER BY created_date NULLS FIRST, transaction_id NULLS FIRST, account_id NULLS FIRST,
                    fresh.amount NULLS FIRST, currency NULLS FIRST, transaction_type NULLS FIRST,
                    description NULLS FIRST, status NULLS FIRST, expected_clear NULLS FIRST)) AS new_id,
       transaction_id AS old_id, * EXCLUDE (transaction_id) REPLACE (amount::DOUBLE AS amount)
FROM fresh
