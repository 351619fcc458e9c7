SELECT customer_id, name, email, count(*) AS duplicate_count FROM raw_customer_profiles GROUP BY ALL HAVING count(*) > 1
