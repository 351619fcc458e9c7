WITH formats(entity, prefix, width) AS (
    VALUES ('CustomerProfiles', 'CUST', 6), ('AccountProducts', 'ACC', 8), ('Loans', 'LOAN', 6),
           ('CreditCards', 'CARD', 6), ('Investments', 'INV', 6), ('PendingTransactions', 'TXN', 8),
           ('FailedTransactions', 'FTXN', 7), ('Branches', 'BR', 3), ('Employees', 'EMP', 5), ('AtmLocations', 'ATM', 4)
), marks AS (
    SELECT entity, prefix, width,
           coalesce(max(CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END), 0) AS mark
    FROM (SELECT *, regexp_extract(substr(id, length(prefix) + 1), '^[0-9]+') AS digits
          FROM formats LEFT JOIN raw_rows USING (entity))
    GROUP BY ALL
)
SELECT entity, mark AS high_water_mark, prefix || printf('%0' || width || 'd', mark + 1) AS next_id FROM marks
