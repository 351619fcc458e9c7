SELECT transaction_id, account_id, error_code,
       CASE error_code WHEN 'E001' THEN 'Insufficient funds' WHEN 'E002' THEN 'Card declined'
                       WHEN 'E003' THEN 'Invalid PIN' WHEN 'E004' THEN 'Expired card'
                       WHEN 'E005' THEN 'Fraud suspected' END AS standard_message
FROM stgFailedTransactions
