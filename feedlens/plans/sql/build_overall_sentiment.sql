-- include: _staged_rss
,
-- include: _article_labels
,
per_source AS (
    SELECT published_at::DATE AS date, source_id,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1, 2
),
computed AS (
    SELECT date, source_id, positive_count, neutral_count, negative_count, total_count,
           ((20000 * positive_count + total_count) // (2 * total_count)) / 100.0 AS positive_pct,
           ((20000 * neutral_count + total_count) // (2 * total_count)) / 100.0 AS neutral_pct,
           ((20000 * negative_count + total_count) // (2 * total_count)) / 100.0 AS negative_pct,
           strftime(date, '%Y-%m-%d') || '_' || source_id AS date_source
    FROM per_source
)
SELECT date, source_id, positive_count, neutral_count, negative_count, total_count,
       positive_pct::DOUBLE AS positive_pct, neutral_pct::DOUBLE AS neutral_pct,
       negative_pct::DOUBLE AS negative_pct, date_source
FROM stored_overall
UNION ALL
SELECT * FROM computed
WHERE date_source > (SELECT coalesce(max(date_source), '1900-01-01_0') FROM stored_overall)
