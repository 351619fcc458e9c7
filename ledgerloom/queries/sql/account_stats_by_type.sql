SELECT account_type, account_count, cents / 100 AS total_balance,
       (2 * cents + sign(cents) * n) // (2 * n) / 100 AS avg_balance, min_balance, max_balance
FROM (SELECT account_type, count(*) AS account_count, (sum(balance) * 100)::HUGEINT AS cents,
             nullif(count(balance), 0) AS n, min(balance)::DOUBLE AS min_balance, max(balance)::DOUBLE AS max_balance
      FROM stgAccountProducts GROUP BY account_type)
ORDER BY total_balance DESC NULLS LAST, account_type NULLS FIRST
