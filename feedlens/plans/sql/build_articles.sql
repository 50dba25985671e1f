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
)
SELECT * FROM articles
