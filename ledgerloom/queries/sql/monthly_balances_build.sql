WITH bases AS (
    SELECT account_id, balance FROM raw_account_products WHERE account_id IS NOT NULL AND balance IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY account_id ORDER BY _imported_at DESC, balance DESC)
), daily AS (
    SELECT bases.account_id, day, balance + coalesce(sum(amount), 0) AS balance
    FROM bases CROSS JOIN range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN stgPendingTransactions AS moved ON moved.account_id = bases.account_id AND created_date::DATE <= day
    GROUP BY bases.account_id, day, bases.balance
)
SELECT account_id, strftime(day, '%Y-%m') AS month, sum(balance)::DOUBLE / count(*) AS avg_balance,
       min(balance)::DOUBLE AS min_balance, max(balance)::DOUBLE AS max_balance,
       arg_max(balance, day)::DOUBLE AS end_balance
FROM daily GROUP BY ALL
