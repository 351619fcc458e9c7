SELECT role, count(*) AS employee_count FROM stgEmployees GROUP BY role
ORDER BY employee_count DESC, role NULLS FIRST
