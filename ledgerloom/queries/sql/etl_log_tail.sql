SELECT * FROM etl_log
ORDER BY id DESC
LIMIT 20
