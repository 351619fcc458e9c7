SELECT branch_id, branch_name, city,
       (SELECT count(DISTINCT employee_id) FROM stgEmployees e WHERE e.branch_id = b.branch_id) AS employee_count,
       (SELECT count(DISTINCT account_id) FROM stgAccountProducts a WHERE a.branch_id = b.branch_id) AS account_count
FROM (SELECT DISTINCT branch_id, branch_name, city FROM stgBranches) b
ORDER BY employee_count DESC, branch_id NULLS FIRST, branch_name NULLS FIRST, city NULLS FIRST
