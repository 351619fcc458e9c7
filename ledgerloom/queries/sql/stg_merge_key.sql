WITH versions AS (
    SELECT * EXCLUDE (_imported_at, _source_file, _file_date), min(_imported_at)::DATE AS loaded_on
    FROM raw_pending_transactions GROUP BY ALL
), staged AS (
    SELECT * FROM versions WHERE transaction_id IS NOT NULL
    QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY transaction_id)
    UNION ALL
    SELECT * EXCLUDE (loaded_on)
    FROM versions JOIN (SELECT DISTINCT _imported_at::DATE AS day FROM raw_pending_transactions) ON day >= loaded_on
    WHERE transaction_id IS NULL
)
SELECT * REPLACE (amount::DOUBLE AS amount) FROM staged
