-- include: _staged_rss
,
-- include: _entries
,
states AS (
    SELECT link, load_utc, title, regexp_replace(summary_html, '<[^>]+>', '', 'g') AS summary, source, published_at
    FROM entries
    WHERE link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY link, load_utc
        ORDER BY try_cast(id AS BIGINT) DESC NULLS LAST, title DESC NULLS LAST, summary_html DESC NULLS LAST,
                 published_at DESC NULLS LAST, source DESC NULLS LAST, id DESC) = 1
),
changed AS (
    SELECT *
    FROM states
    WINDOW w AS (PARTITION BY link ORDER BY load_utc)
    QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR summary IS DISTINCT FROM lag(summary) OVER w
),
kept AS (
    SELECT *, row_number() OVER w AS version, lead(load_utc) OVER w AS valid_to
    FROM changed
    WINDOW w AS (PARTITION BY link ORDER BY load_utc)
),
-- include: _labels
SELECT l.link, l.version, l.title, l.summary, l.load_utc AS valid_from, l.valid_to,
       coalesce(round(t.total * 10000000)::BIGINT / (10000000 * t.n), 0) AS title_sentiment_score, l.label AS title_sentiment_label
FROM labelled l
LEFT JOIN sums t ON t.k = l.k AND t.field = 'title'
