WITH links(child, column_name, parent) AS (
    VALUES ('AccountProducts', 'customer_id', 'CustomerProfiles'),
           ('Loans', 'account_id', 'AccountProducts'),
           ('CreditCards', 'account_id', 'AccountProducts'),
           ('Investments', 'account_id', 'AccountProducts'),
           ('PendingTransactions', 'account_id', 'AccountProducts'),
           ('FailedTransactions', 'account_id', 'AccountProducts'),
           ('AccountProducts', 'branch_id', 'Branches'),
           ('Employees', 'branch_id', 'Branches'),
           ('AtmLocations', 'branch_id', 'Branches')
), children(child, column_name, id) AS (
    SELECT 'AccountProducts', 'customer_id', customer_id FROM stgAccountProducts
    UNION ALL SELECT 'Loans', 'account_id', account_id FROM stgLoans
    UNION ALL SELECT 'CreditCards', 'account_id', account_id FROM stgCreditCards
    UNION ALL SELECT 'Investments', 'account_id', account_id FROM stgInvestments
    UNION ALL SELECT 'PendingTransactions', 'account_id', account_id FROM stgPendingTransactions
    UNION ALL SELECT 'FailedTransactions', 'account_id', account_id FROM stgFailedTransactions
    UNION ALL SELECT 'AccountProducts', 'branch_id', branch_id FROM stgAccountProducts
    UNION ALL SELECT 'Employees', 'branch_id', branch_id FROM stgEmployees
    UNION ALL SELECT 'AtmLocations', 'branch_id', branch_id FROM stgAtmLocations
)
SELECT 'stg' || l.child AS child_table, l.column_name, 'stg' || parent AS parent_table,
       count(c.child) AS child_rows, count(c.child) - count(c.id) AS null_rows,
       count(c.id) - count(p.id) AS orphan_rows, count(DISTINCT c.id) - count(DISTINCT p.id) AS orphan_ids
FROM links l
LEFT JOIN children c ON c.child = l.child AND c.column_name = l.column_name
LEFT JOIN (SELECT DISTINCT entity, id FROM raw_rows) p ON p.entity = parent AND p.id = c.id
GROUP BY ALL
