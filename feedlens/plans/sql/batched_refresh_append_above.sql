-- Daily report after one refresh per UTC load day with insert-only features and append-above
-- days: features keep the values of the first load day that produced the event; a publish date
-- is appended in the first batch that computes it, only if no earlier-stored feature has a later
-- date, with the counts of that batch.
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
           published_at, published_local, first_day
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY load_day) AS r,
                 min(load_day) OVER (PARTITION BY event_id) AS first_day
          FROM day_kept)
    WHERE r = 1
),
-- include: _labels
,
per_batch AS (
    SELECT published_at::DATE AS date, first_day,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1, 2
),
per_date AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY first_day) AS r FROM per_batch)
    WHERE r = 1
),
marked AS (
    SELECT *, min(first_day) OVER (ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_k0
    FROM per_date
)
SELECT date, positive_count, neutral_count, negative_count, total_count,
       ((20000 * positive_count + total_count) // (2 * total_count)) / 100.0 AS positive_pct,
       ((20000 * neutral_count + total_count) // (2 * total_count)) / 100.0 AS neutral_pct,
       ((20000 * negative_count + total_count) // (2 * total_count)) / 100.0 AS negative_pct
FROM marked
WHERE later_k0 IS NULL OR later_k0 >= first_day
