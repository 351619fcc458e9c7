SELECT coalesce(t.transaction_type, 'Unknown') AS transaction_type, coalesce(t.status, 'pending') AS status,
       count(*) AS transaction_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
       coalesce(avg(amount), 0) AS avg_amount, source_table, TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM (SELECT transaction_type, status, amount, 'stgPendingTransactions' AS source_table FROM stgPendingTransactions
      UNION ALL
      SELECT transaction_type, 'failed', amount, 'stgFailedTransactions' FROM stgFailedTransactions) t
GROUP BY t.transaction_type, t.status, source_table
