-- Entry fields of the staged messages, by exact key.
WITH staged AS (
    SELECT id,
           load_timestamp AT TIME ZONE 'UTC' AS load_utc,
           CASE WHEN ok THEN json_extract_string(rss_entry, '$.title') END AS title,
           CASE WHEN ok THEN json_extract_string(rss_entry, '$.summary') END AS summary_html,
           CASE WHEN ok THEN json_extract_string(rss_entry, '$.link') END AS link,
           CASE WHEN ok THEN json_extract_string(rss_entry, '$.published') END AS published,
           CASE WHEN ok THEN json_extract_string(rss_entry, '$.source') END AS source
    FROM (
        SELECT *, rss_entry IS NOT NULL AND json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT' AS ok
        FROM rss_staging
    )
)
