SELECT 'segment' AS dimension, coalesce(segment, 'Unknown') AS label, count(*) AS customer_count
FROM stgCustomerProfiles GROUP BY 2
UNION ALL
SELECT 'risk_rating', coalesce(risk_rating, 'Unknown'), count(*) FROM stgCustomerProfiles GROUP BY 2
ORDER BY dimension, customer_count DESC, label
