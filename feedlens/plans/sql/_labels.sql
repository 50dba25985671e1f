-- Labels of kept articles: lexicon hits with their two predecessors in the title and the
-- tag-free summary, and the label of each field's exact mean; reads `kept`.
articles AS (
    SELECT row_number() OVER () AS k, kept.*,
           regexp_extract_all(lower(title), '[a-z]+(?:''[a-z]+)?') AS title_toks,
           regexp_extract_all(lower(summary), '[a-z]+(?:''[a-z]+)?') AS summary_toks
    FROM kept
),
field_tokens AS (
    SELECT k, 'title' AS field, title_toks AS toks FROM articles WHERE len(title_toks) > 0
    UNION ALL
    SELECT k, 'summary' AS field, summary_toks AS toks FROM articles WHERE len(summary_toks) > 0
),
tokens AS (
    SELECT k, field, pos, toks[pos] AS tok,
           CASE WHEN pos > 1 THEN toks[pos - 1] END AS prev1,
           CASE WHEN pos > 2 THEN toks[pos - 2] END AS prev2
    FROM (SELECT k, field, toks, unnest(range(1, len(toks) + 1)) AS pos FROM field_tokens)
),
hits AS (
    SELECT t.k, t.field,
           least(greatest(w.polarity * coalesce(b.intensity, 1.000), -1), 1)
           * CASE WHEN t.prev1 IN ('not', 'no', 'never') OR t.prev1 LIKE '%n''t'
                       OR (b.intensity IS NOT NULL AND (t.prev2 IN ('not', 'no', 'never') OR t.prev2 LIKE '%n''t'))
                  THEN -0.5 ELSE 1 END AS value
    FROM tokens t
    JOIN lexicon w ON w.word = t.tok AND w.polarity IS NOT NULL
    LEFT JOIN lexicon b ON b.word = t.prev1 AND b.intensity IS NOT NULL
),
sums AS (SELECT k, field, sum(value) AS total, count(*) AS n FROM hits GROUP BY k, field),
labelled AS (
    SELECT a.*,
           hour(a.published_at) AS published_hour,
           md5(a.source) AS source_id,
           CASE WHEN t.n IS NULL THEN 'neutral'
                WHEN t.total > 0.1 * t.n THEN 'positive'
                WHEN t.total < -0.1 * t.n THEN 'negative'
                ELSE 'neutral' END AS label,
           CASE WHEN s.n IS NULL THEN 'neutral'
                WHEN s.total > 0.1 * s.n THEN 'positive'
                WHEN s.total < -0.1 * s.n THEN 'negative'
                ELSE 'neutral' END AS summary_label
    FROM articles a
    LEFT JOIN sums t ON t.k = a.k AND t.field = 'title'
    LEFT JOIN sums s ON s.k = a.k AND s.field = 'summary'
)
