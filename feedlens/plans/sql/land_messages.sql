-- include: _staged_queue
SELECT strftime(load_utc, '%Y-%m-%d') AS ingest_date, id AS msg_id, title, summary_html AS summary,
       link, published, source
FROM staged
