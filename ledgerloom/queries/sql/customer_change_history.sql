WITH states AS (
    SELECT * EXCLUDE (_imported_at, _source_file, _file_date), _imported_at AS valid_from,
           (name, email, phone, address, city, state, segment, risk_rating, created_date, status) AS details
    FROM raw_customer_profiles
    WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, _imported_at
        ORDER BY _file_date DESC, _source_file DESC, name DESC, email DESC, phone DESC, address DESC, city DESC,
                 state DESC, segment DESC, risk_rating DESC, created_date DESC, status DESC)
), changes AS (
    SELECT * EXCLUDE (details) FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT * EXCLUDE (valid_from), (row_number() OVER in_time)::INTEGER AS version, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
