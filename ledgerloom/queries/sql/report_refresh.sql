WITH sizes(report, row_count) AS (
    SELECT 'rptDashboardKPIs', coalesce(sum(CASE
               WHEN entity IN ('AccountProducts', 'Loans') THEN 3
               WHEN entity IN ('CustomerProfiles', 'PendingTransactions', 'CreditCards', 'Investments') THEN 2
               ELSE 1 END), 0)::BIGINT
    FROM (SELECT DISTINCT entity FROM raw_rows)
    UNION ALL SELECT 'rptCustomerSummary', count(DISTINCT (segment, risk_rating, status)) FROM raw_customer_profiles
    UNION ALL SELECT 'rptAccountSummary', count(DISTINCT (account_type, currency, status)) FROM raw_account_products
    UNION ALL SELECT 'rptTransactionSummary', count(DISTINCT (transaction_type, status))
                     + (SELECT count(DISTINCT (transaction_type, 'failed')) FROM raw_failed_transactions)
              FROM raw_pending_transactions
    UNION ALL SELECT 'rptLoanSummary', count(DISTINCT (loan_type, status)) FROM raw_loans
    UNION ALL SELECT 'rptBranchSummary', count(*) FROM stgBranches
    UNION ALL SELECT 'rptDailyMetrics', count(DISTINCT (entity, _imported_at::DATE)) FROM raw_rows
)
SELECT *, CASE WHEN row_count > 0 THEN TIMESTAMP '2026-03-27 09:30:00' END AS updated_at FROM sizes
