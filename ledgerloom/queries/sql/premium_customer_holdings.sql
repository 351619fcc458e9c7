SELECT customer_id, name, segment, account_type, balance::DOUBLE AS balance,
       loan_type, principal::DOUBLE AS principal, outstanding::DOUBLE AS outstanding
FROM stgCustomerProfiles LEFT JOIN stgAccountProducts USING (customer_id) LEFT JOIN stgLoans USING (account_id)
WHERE segment = 'premium'
