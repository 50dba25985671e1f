-- include: _staged_rss
,
-- include: _entries
SELECT id, link, published_at, source, summary_html, title, load_utc AS load_timestamp
FROM entries
