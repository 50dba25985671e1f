-- The kept copy of each link: latest load time, then larger integer id, title, summary, publish
-- time and source.
-- include: _entries
,
kept AS (
    SELECT link, title, regexp_replace(summary_html, '<[^>]+>', '', 'g') AS summary, source,
           published_at, published_local, load_utc
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY link
                   ORDER BY load_utc DESC, try_cast(id AS BIGINT) DESC NULLS LAST, title DESC NULLS LAST,
                            summary_html DESC NULLS LAST, published_at DESC NULLS LAST, source DESC NULLS LAST,
                            id DESC) AS rn
        FROM entries
    )
    WHERE rn = 1
)
