SELECT error_code, count(*) AS failure_count FROM stgFailedTransactions GROUP BY error_code
ORDER BY failure_count DESC, error_code NULLS FIRST
