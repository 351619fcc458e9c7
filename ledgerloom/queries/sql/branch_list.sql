SELECT branch_id, branch_name, city, state, phone
FROM stgBranches
ORDER BY branch_name NULLS FIRST, branch_id NULLS FIRST, city NULLS FIRST, state NULLS FIRST, phone NULLS FIRST
LIMIT 50
