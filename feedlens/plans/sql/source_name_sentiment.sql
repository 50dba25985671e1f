-- include: _staged_rss
,
-- include: _article_labels
,
per_name AS (
    SELECT published_at::DATE AS date, source AS source_name,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1, 2
)
SELECT date, source_name, positive_count, neutral_count, negative_count, total_count,
       CASE WHEN total_count > 0 THEN ((20000 * positive_count + total_count) // (2 * total_count)) / 100.0 ELSE 0 END AS positive_pct,
       CASE WHEN total_count > 0 THEN ((20000 * neutral_count + total_count) // (2 * total_count)) / 100.0 ELSE 0 END AS neutral_pct,
       CASE WHEN total_count > 0 THEN ((20000 * negative_count + total_count) // (2 * total_count)) / 100.0 ELSE 0 END AS negative_pct
FROM per_name
ORDER BY date DESC, source_name ASC NULLS LAST
