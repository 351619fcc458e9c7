WITH versions AS (
    SELECT * EXCLUDE (_imported_at, _source_file, _file_date),
           min(_imported_at)::DATE AS first_seen_on, count(*) AS deliveries
    FROM raw_account_products WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (first_seen_on, deliveries) REPLACE (balance::DOUBLE AS balance),
       min(first_seen_on) OVER (PARTITION BY account_id) AS key_staged_on, first_seen_on, deliveries
FROM versions
QUALIFY first_seen_on > key_staged_on
