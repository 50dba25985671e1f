-- include: _staged_rss
,
-- include: _article_labels
,
daily AS (
    SELECT published_at::DATE AS date,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1
),
computed AS (
    SELECT date, positive_count, neutral_count, negative_count, total_count,
           ((20000 * positive_count + total_count) // (2 * total_count)) / 100.0 AS positive_pct,
           ((20000 * neutral_count + total_count) // (2 * total_count)) / 100.0 AS neutral_pct,
           ((20000 * negative_count + total_count) // (2 * total_count)) / 100.0 AS negative_pct
    FROM daily
),
mark AS (SELECT coalesce(max(date), DATE '1900-01-01') AS m FROM stored_trends)
SELECT date, positive_count, neutral_count, negative_count, total_count,
       positive_pct::DOUBLE AS positive_pct, neutral_pct::DOUBLE AS neutral_pct, negative_pct::DOUBLE AS negative_pct
FROM stored_trends
UNION ALL
SELECT * FROM computed WHERE date > (SELECT m FROM mark)
