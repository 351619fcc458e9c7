SELECT table_name, count(*) AS steps, count(*) FILTER (failed) AS failures,
       max(started_at) FILTER (failed) AS last_failure,
       max(date_sub('second', started_at, completed_at)) AS longest_seconds, arg_max(failed, id) AS is_failing
FROM (SELECT *, status IS NOT DISTINCT FROM 'failed' OR ends_with(operation, '_failed') AS failed FROM etl_log)
GROUP BY table_name
ORDER BY is_failing DESC, failures DESC, table_name NULLS FIRST
