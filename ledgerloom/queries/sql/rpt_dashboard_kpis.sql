WITH kpis(kpi_name, value, kpi_format, kpi_category) AS (
    SELECT 'total_customers', count(*)::DOUBLE, 'number', 'customer' FROM stgCustomerProfiles
    UNION ALL SELECT 'active_customers', count(*), 'number', 'customer' FROM stgCustomerProfiles
              WHERE status = 'active' OR status IS NULL
    UNION ALL SELECT 'total_accounts', count(*), 'number', 'account' FROM stgAccountProducts
    UNION ALL SELECT 'total_balance', sum(balance), 'currency', 'account' FROM stgAccountProducts
    UNION ALL SELECT 'avg_account_balance', avg(balance), 'currency', 'account' FROM stgAccountProducts
    UNION ALL SELECT 'total_loans', count(*), 'number', 'loan' FROM stgLoans
    UNION ALL SELECT 'active_loans', count(*), 'number', 'loan' FROM stgLoans WHERE status = 'active' OR status IS NULL
    UNION ALL SELECT 'total_loan_amount', sum(principal), 'currency', 'loan' FROM stgLoans
    UNION ALL SELECT 'pending_transactions', count(*), 'number', 'transaction' FROM stgPendingTransactions
    UNION ALL SELECT 'pending_amount', sum(amount), 'currency', 'transaction' FROM stgPendingTransactions
    UNION ALL SELECT 'failed_transactions', count(*), 'number', 'transaction' FROM stgFailedTransactions
    UNION ALL SELECT 'total_branches', count(*), 'number', 'operations' FROM stgBranches
    UNION ALL SELECT 'total_employees', count(*), 'number', 'operations' FROM stgEmployees
    UNION ALL SELECT 'total_atms', count(*), 'number', 'operations' FROM stgAtmLocations
    UNION ALL SELECT 'total_credit_cards', count(*), 'number', 'products' FROM stgCreditCards
    UNION ALL SELECT 'total_credit_limit', sum(credit_limit), 'currency', 'products' FROM stgCreditCards
    UNION ALL SELECT 'total_investments', count(*), 'number', 'products' FROM stgInvestments
    UNION ALL SELECT 'total_investment_value', sum(current_value), 'currency', 'products' FROM stgInvestments
)
SELECT kpi_name, coalesce(value, 0) AS kpi_value, kpi_format, kpi_category,
       TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM kpis
