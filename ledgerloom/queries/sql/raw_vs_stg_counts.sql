WITH counts(table_name, raw_count, stg_count) AS (
    SELECT 'CustomerProfiles', count(*), (SELECT count(*) FROM stgCustomerProfiles) FROM raw_customer_profiles
    UNION ALL SELECT 'AccountProducts', count(*), (SELECT count(*) FROM stgAccountProducts) FROM raw_account_products
    UNION ALL SELECT 'Loans', count(*), (SELECT count(*) FROM stgLoans) FROM raw_loans
)
SELECT *, raw_count - stg_count AS duplicates_removed FROM counts
