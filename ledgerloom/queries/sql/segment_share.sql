SELECT segment, customer_count, (20000 * customer_count + everyone) // (2 * everyone) / 100 AS percentage
FROM (SELECT segment, count(*) AS customer_count, sum(count(*)) OVER () AS everyone
      FROM stgCustomerProfiles GROUP BY segment)
ORDER BY customer_count DESC, segment NULLS FIRST
