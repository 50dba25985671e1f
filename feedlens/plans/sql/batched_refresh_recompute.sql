-- Daily report after one refresh per UTC load day with upserted events: each event keeps the
-- values of the latest load day that produced it.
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
),
kept AS (
    SELECT link, title, regexp_replace(summary_html, '<[^>]+>', '', 'g') AS summary, source,
           published_at, published_local
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY load_day DESC) AS r FROM day_kept)
    WHERE r = 1
),
-- include: _labels
,
daily AS (
    SELECT published_at::DATE AS date,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1
)
SELECT date, positive_count, neutral_count, negative_count, total_count,
       ((20000 * positive_count + total_count) // (2 * total_count)) / 100.0 AS positive_pct,
       ((20000 * neutral_count + total_count) // (2 * total_count)) / 100.0 AS neutral_pct,
       ((20000 * negative_count + total_count) // (2 * total_count)) / 100.0 AS negative_pct
FROM daily
