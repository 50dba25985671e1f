-- Queue messages whose body is a JSON object, as staged entries: msg_id is the id and the
-- enqueue time the load time.
WITH staged AS (
    SELECT json_extract_string(body, '$.msg_id') AS id,
           enqueued_at AT TIME ZONE 'UTC' AS load_utc,
           json_extract_string(body, '$.rss_entry.title') AS title,
           json_extract_string(body, '$.rss_entry.summary') AS summary_html,
           json_extract_string(body, '$.rss_entry.link') AS link,
           json_extract_string(body, '$.rss_entry.published') AS published,
           json_extract_string(body, '$.rss_entry.source') AS source
    FROM queue_messages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
