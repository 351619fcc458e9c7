SELECT * REPLACE (amount::DOUBLE AS amount)
FROM (SELECT * EXCLUDE (_imported_at, _source_file, _file_date),
             CASE WHEN min(_imported_at) < '2026-03-16' THEN 1 ELSE 2 END AS run
      FROM raw_failed_transactions GROUP BY ALL)
