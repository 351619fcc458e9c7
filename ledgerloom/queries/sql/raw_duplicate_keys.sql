SELECT customer_id, count(*) AS row_count FROM raw_customer_profiles GROUP BY ALL HAVING count(*) > 1
