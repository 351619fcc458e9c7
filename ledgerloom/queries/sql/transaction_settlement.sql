SELECT account_id, currency, created_date::DATE + 2 AS clear_date, count(*) AS transaction_count,
       coalesce(sum(signed) FILTER (signed > 0), 0)::DOUBLE AS credits,
       coalesce(sum(signed) FILTER (signed < 0), 0)::DOUBLE AS debits,
       coalesce(sum(signed), 0)::DOUBLE AS net_amount
FROM (SELECT *, CASE WHEN transaction_type = 'credit' THEN abs(amount) ELSE -abs(amount) END AS signed
      FROM stgPendingTransactions)
GROUP BY ALL
