WITH balances AS (
    SELECT account_id, balance FROM raw_account_products WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _imported_at DESC, balance DESC) = 1
), movements AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY account_id ORDER BY created_date) AS moved
    FROM stgPendingTransactions WHERE account_id IS NOT NULL AND created_date IS NOT NULL
)
SELECT transaction_id, account_id, created_date, amount::DOUBLE AS amount,
       moved::DOUBLE AS running_amount, (moved + balance)::DOUBLE AS projected_balance
FROM movements LEFT JOIN balances USING (account_id)
