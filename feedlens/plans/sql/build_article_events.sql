-- include: _staged_rss
,
-- include: _entries
,
kept AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY link
                   ORDER BY load_utc DESC, try_cast(id AS BIGINT) DESC NULLS LAST, title DESC NULLS LAST,
                            summary_html DESC NULLS LAST, published_at DESC NULLS LAST, source DESC NULLS LAST,
                            id DESC) AS rn
        FROM entries
    )
    WHERE rn = 1
),
articles AS (
    SELECT id, md5(link) AS clean_id, link, published_at, source,
           regexp_replace(summary_html, '<[^>]+>', '', 'g') AS summary, title, load_utc AS load_timestamp
    FROM kept
),
events AS (
    SELECT md5(coalesce(link, '') || '-' || strftime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS event_id,
           CASE WHEN source IS NOT NULL THEN md5(source) END AS source_id,
           (year(published_at) * 10000 + month(published_at) * 100 + day(published_at))::INT AS date_key,
           link, title, summary, published_at, load_timestamp,
           CASE WHEN title IS NULL THEN 0 ELSE len(regexp_extract_all(title, '[ \t\n\x0b\f\r]+')) + 1 END::INT AS title_word_count,
           CASE WHEN summary IS NULL THEN 0 ELSE len(regexp_extract_all(summary, '[ \t\n\x0b\f\r]+')) + 1 END::INT AS summary_word_count
    FROM articles
)
SELECT * FROM events
