SELECT source, event_date, transaction_type, status, count(*) AS transaction_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_amount, coalesce(avg(amount), 0) AS avg_amount
FROM (SELECT 'pending' AS source, created_date::DATE AS event_date, transaction_type, status, amount
      FROM stgPendingTransactions
      UNION ALL
      SELECT 'failed', attempted_date, transaction_type, 'failed', amount FROM stgFailedTransactions)
GROUP BY ALL
