WITH payload AS (
    SELECT id,
           load_timestamp,
           CASE WHEN rss_entry IS NOT NULL AND json_valid(rss_entry)
                THEN json_type(rss_entry) = 'OBJECT' ELSE false END AS is_object,
           rss_entry
    FROM rss_staging
),
checked AS (
    SELECT id,
           load_timestamp,
           CASE WHEN NOT is_object THEN 'no_payload'
                WHEN json_extract_string(rss_entry, '$.link') IS NULL THEN 'no_link'
                WHEN json_extract_string(rss_entry, '$.title') IS NULL THEN 'no_title'
           END AS reason
    FROM payload
)
SELECT id, load_timestamp, reason FROM checked WHERE reason IS NOT NULL
