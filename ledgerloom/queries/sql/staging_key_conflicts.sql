SELECT 'stg' || entity AS table_name, count(*) AS staged_rows, count(*) - count(id) AS null_key_rows,
       count(DISTINCT id) AS distinct_keys, count(DISTINCT id) FILTER (versions > 1) AS repeated_keys,
       max(versions) AS most_versions
FROM (SELECT entity, id, count(id) OVER (PARTITION BY entity, id) AS versions FROM staged_rows)
GROUP BY entity
