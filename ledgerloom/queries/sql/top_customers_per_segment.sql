SELECT customer_id, name, segment, total::DOUBLE AS total_balance,
       (rank() OVER (PARTITION BY segment ORDER BY total DESC))::INT AS rank_in_segment
FROM (SELECT customer_id, name, segment, coalesce(sum(balance), 0) AS total
      FROM stgCustomerProfiles LEFT JOIN stgAccountProducts USING (customer_id) GROUP BY ALL)
QUALIFY rank_in_segment <= 5
ORDER BY segment NULLS FIRST, rank_in_segment, customer_id NULLS FIRST, name NULLS FIRST
