-- Elements of the landing files that are JSON arrays, each distinct file once, as staged
-- entries: msg_id is the id and the file's write time the load time.
WITH files AS (
    SELECT file_name, any_value(written_at) AS written_at, any_value(content) AS content
    FROM landing_files
    GROUP BY file_name
),
elements AS (
    SELECT file_name, written_at, unnest(json_extract(content, '$[*]')) AS m
    FROM files
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END
),
staged AS (
    SELECT file_name,
           json_extract_string(m, '$.msg_id') AS id,
           written_at AT TIME ZONE 'UTC' AS load_utc,
           json_extract_string(m, '$.rss_entry.title') AS title,
           json_extract_string(m, '$.rss_entry.summary') AS summary_html,
           json_extract_string(m, '$.rss_entry.link') AS link,
           json_extract_string(m, '$.rss_entry.published') AS published,
           json_extract_string(m, '$.rss_entry.source') AS source
    FROM elements
)
