-- include: _staged_landing
SELECT file_name, id, title, summary_html AS summary, link, published, source, load_utc AS load_timestamp
FROM staged
