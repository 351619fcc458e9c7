SELECT * EXCLUDE (_imported_at, _source_file, _file_date) REPLACE (balance::DOUBLE AS balance)
FROM (SELECT *, CASE WHEN _imported_at < '2026-03-16' THEN 1 ELSE 2 END AS run FROM raw_account_products) a
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY run, _file_date NULLS FIRST, _source_file, customer_id NULLS FIRST, branch_id NULLS FIRST,
             account_type NULLS FIRST, account_number NULLS FIRST, a.balance NULLS FIRST, currency NULLS FIRST,
             opened_date NULLS FIRST, status NULLS FIRST) = 1
