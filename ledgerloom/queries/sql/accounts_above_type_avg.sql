SELECT account_id, account_type, balance::DOUBLE AS balance, (2 * cents + sign(cents) * n) // (2 * n) / 100 AS type_avg
FROM stgAccountProducts a
JOIN (SELECT account_type, (sum(balance) * 100)::HUGEINT AS cents, nullif(count(balance), 0) AS n
      FROM stgAccountProducts GROUP BY account_type) USING (account_type)
WHERE (a.balance::DECIMAL(38, 2) * 100)::HUGEINT * n > cents
