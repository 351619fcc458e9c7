SELECT 'segment' AS filter_name, segment AS filter_value FROM raw_customer_profiles
UNION SELECT 'risk_rating', risk_rating FROM raw_customer_profiles
UNION SELECT 'account_type', account_type FROM raw_account_products
UNION SELECT 'account_status', status FROM raw_account_products
