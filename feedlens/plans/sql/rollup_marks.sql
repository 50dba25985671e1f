SELECT 'stored_trends' AS table_name,
       coalesce(strftime(max(date), '%Y-%m-%d'), '1900-01-01') AS mark
FROM stored_trends
UNION ALL
SELECT 'stored_overall' AS table_name,
       coalesce(max(date_source), '1900-01-01_0') AS mark
FROM stored_overall
