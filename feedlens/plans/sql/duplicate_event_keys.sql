-- Events of a refresh per UTC load day: each (link, load day) keeps its best copy, whose key
-- includes the publish time.
-- include: _staged_rss
,
-- include: _entries
,
day_kept AS (
    SELECT *, load_utc::DATE AS load_day,
           md5(coalesce(link, '') || '-' || strftime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS event_id
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY link, load_utc::DATE
                   ORDER BY load_utc DESC, try_cast(id AS BIGINT) DESC NULLS LAST, title DESC NULLS LAST,
                            summary_html DESC NULLS LAST, published_at DESC NULLS LAST, source DESC NULLS LAST,
                            id DESC) AS rn
        FROM entries
    )
    WHERE rn = 1
)
SELECT link, count(DISTINCT event_id)::BIGINT AS events,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM day_kept
GROUP BY link
HAVING count(DISTINCT event_id) > 1
