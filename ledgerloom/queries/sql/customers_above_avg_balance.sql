SELECT customer_id, name, segment, total::DOUBLE AS total_balance
FROM (SELECT *, (SELECT sum(balance) FROM stgAccountProducts a WHERE a.customer_id = c.customer_id) AS total
      FROM stgCustomerProfiles c)
WHERE total * (SELECT count(balance) FROM stgAccountProducts) > (SELECT sum(balance) FROM stgAccountProducts)
ORDER BY total DESC, customer_id, name NULLS FIRST, segment NULLS FIRST
LIMIT 20
