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
mark AS (SELECT coalesce(max(date), DATE '1900-01-01') AS m FROM stored_trends)
SELECT d.date, d.total_count AS computed_total, s.total_count AS stored_total, s.date IS NOT NULL AS in_store
FROM daily d
LEFT JOIN stored_trends s ON s.date = d.date
WHERE d.date <= (SELECT m FROM mark)
