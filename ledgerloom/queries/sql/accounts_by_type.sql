SELECT coalesce(g.account_type, 'Unknown') AS account_type, sum(n)::BIGINT AS account_count,
       sum(total)::DOUBLE AS balance, (sum(total) FILTER (total > 0))::DOUBLE AS positive_balance
FROM (SELECT account_type, currency, status, count(*) AS n, coalesce(sum(balance), 0) AS total
      FROM stgAccountProducts GROUP BY ALL) g
GROUP BY 1
