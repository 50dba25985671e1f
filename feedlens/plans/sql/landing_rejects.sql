WITH files AS (
    SELECT file_name, any_value(written_at) AS written_at, any_value(content) AS content
    FROM landing_files
    GROUP BY file_name
)
SELECT file_name,
       written_at,
       CASE WHEN json_valid(content) THEN 'not_array' ELSE 'invalid_json' END AS reason
FROM files
WHERE CASE WHEN json_valid(content) THEN json_type(content) <> 'ARRAY' ELSE true END
