WITH figures(card, kpi_format, total, n) AS (
    SELECT 'total_customers', 'number', count(*), 1 FROM stgCustomerProfiles
    UNION ALL SELECT 'active_customers', 'number', count(*), 1 FROM stgCustomerProfiles
              WHERE status = 'active' OR status IS NULL
    UNION ALL SELECT 'high_risk_customers', 'number', count(*), 1 FROM stgCustomerProfiles WHERE risk_rating = 'high'
    UNION ALL SELECT 'segments', 'number', count(DISTINCT segment), 1 FROM stgCustomerProfiles
    UNION ALL SELECT 'total_accounts', 'number', count(*), 1 FROM stgAccountProducts
    UNION ALL SELECT 'total_balance', 'currency', sum(balance), 1 FROM stgAccountProducts
    UNION ALL SELECT 'avg_account_balance', 'currency', sum(balance), count(balance) FROM stgAccountProducts
    UNION ALL SELECT 'total_loans', 'number', count(*), 1 FROM stgLoans
    UNION ALL SELECT 'active_loans', 'number', count(*), 1 FROM stgLoans WHERE status = 'active' OR status IS NULL
    UNION ALL SELECT 'total_loan_amount', 'currency', sum(principal), 1 FROM stgLoans
    UNION ALL SELECT 'avg_interest_rate', 'percent', sum(interest_rate), count(interest_rate) FROM stgLoans
    UNION ALL SELECT 'total_credit_cards', 'number', count(*), 1 FROM stgCreditCards
    UNION ALL SELECT 'pending_transactions', 'number', count(*), 1 FROM stgPendingTransactions
    UNION ALL SELECT 'total_branches', 'number', count(*), 1 FROM stgBranches
    UNION ALL SELECT 'total_employees', 'number', count(*), 1 FROM stgEmployees
    UNION ALL SELECT 'total_atms', 'number', count(*), 1 FROM stgAtmLocations
    UNION ALL SELECT 'atms_online', 'number', count(*), 1 FROM stgAtmLocations WHERE status = 'operational'
    UNION ALL SELECT 'total_disputes', 'number', 0, 1
), exact AS (
    SELECT card, kpi_format, (coalesce(total, 0) * 100)::HUGEINT AS cents, greatest(n, 1) AS n FROM figures
)
SELECT card, cents / (100 * n) AS kpi_value, kpi_format,
       CASE kpi_format
           WHEN 'currency' THEN format('${:,.2f}', (2 * cents + sign(cents) * n) // (2 * n) / 100)
           WHEN 'percent' THEN format('{:.1f}%', (2 * cents + sign(cents) * 10 * n) // (20 * n) / 10)
           ELSE format('{:,}', (cents // 100)::BIGINT)
       END AS display
FROM exact
