SELECT branch_id, branch_name, city, coalesce(state, '') AS state, 0::BIGINT AS customer_count,
       (SELECT count(*) FROM stgAccountProducts a WHERE a.branch_id = b.branch_id) AS account_count,
       (SELECT count(*) FROM stgEmployees e WHERE e.branch_id = b.branch_id) AS employee_count,
       TIMESTAMP '2026-03-27 09:30:00' AS updated_at
FROM stgBranches b
