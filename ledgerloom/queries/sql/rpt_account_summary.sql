SELECT coalesce(a.account_type, 'Unknown') AS account_type, coalesce(a.currency, 'USD') AS currency,
       coalesce(a.status, 'active') AS status, count(*) AS account_count,
       coalesce(sum(balance), 0)::DOUBLE AS total_balance, coalesce(avg(balance), 0) AS avg_balance,
       coalesce(min(balance), 0)::DOUBLE AS min_balance, coalesce(max(balance), 0)::DOUBLE AS max_balance,
       TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM stgAccountProducts a GROUP BY a.account_type, a.currency, a.status
