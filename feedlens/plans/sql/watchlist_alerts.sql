-- include: _staged_rss
,
-- include: _article_labels
,
texts AS (
    SELECT *, ' ' || array_to_string(title_toks, ' ') || ' ' AS title_text, ' ' || array_to_string(summary_toks, ' ') || ' ' AS summary_text
    FROM labelled
),
listed AS (
    SELECT watch_id, unnest(phrases) AS phrase, false AS excluded FROM watchlists
    UNION ALL
    SELECT watch_id, unnest(excluded), true FROM watchlists
),
searches AS (
    SELECT DISTINCT watch_id, excluded, ' ' || array_to_string(regexp_extract_all(lower(phrase), '[a-z]+(?:''[a-z]+)?'), ' ') || ' ' AS phrase
    FROM listed
    WHERE len(regexp_extract_all(lower(phrase), '[a-z]+(?:''[a-z]+)?')) > 0
)
SELECT s.watch_id, t.link, t.source, t.published_at,
       count(*) FILTER (WHERE NOT s.excluded) AS phrases_found, any_value(t.label) AS title_sentiment_label
FROM texts t
JOIN searches s ON contains(t.title_text, s.phrase) OR contains(t.summary_text, s.phrase)
GROUP BY s.watch_id, t.k, t.link, t.source, t.published_at
HAVING NOT bool_or(s.excluded)
