SELECT 'raw' || entity AS table_name, _source_file AS source_file, _file_date AS file_date,
       min(_imported_at) AS first_imported_at, count(DISTINCT _imported_at) AS import_count, count(*) AS row_count,
       CASE WHEN regexp_full_match(_file_date, '[0-9]{8}')
            THEN min(_imported_at)::DATE - try_strptime(_file_date, '%Y%m%d')::DATE END::INT AS days_late
FROM raw_rows GROUP BY entity, _source_file, _file_date
