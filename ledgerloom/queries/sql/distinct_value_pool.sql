WITH pools(pool, pool_value) AS (
    SELECT 'name', name FROM (SELECT regexp_replace(name, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS name
                              FROM raw_customer_profiles) WHERE length(name) >= 2
    UNION SELECT 'active_account', account_id FROM raw_account_products WHERE status = 'active'
    UNION SELECT 'branch', branch_id FROM raw_branches
)
SELECT *, row_number() OVER (PARTITION BY pool ORDER BY pool_value) AS position FROM pools WHERE pool_value IS NOT NULL
