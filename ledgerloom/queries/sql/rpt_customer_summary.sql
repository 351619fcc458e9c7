SELECT coalesce(c.segment, 'Unknown') AS segment, coalesce(c.risk_rating, 'Unknown') AS risk_rating,
       count(*) AS customer_count, coalesce(c.status, 'active') AS status, TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM stgCustomerProfiles c GROUP BY c.segment, c.risk_rating, c.status
