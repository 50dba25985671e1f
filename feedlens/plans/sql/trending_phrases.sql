-- include: _staged_rss
,
-- include: _kept_latest
,
texts AS (
    SELECT row_number() OVER () AS k, date_trunc('week', published_at)::DATE AS week,
           regexp_extract_all(lower(title), '[a-z]+(?:''[a-z]+)?') AS title_toks,
           regexp_extract_all(lower(summary), '[a-z]+(?:''[a-z]+)?') AS summary_toks
    FROM kept
),
used AS (
    SELECT DISTINCT k, week, toks[i] || ' ' || toks[i + 1] AS phrase
    FROM (
        SELECT k, week, toks, unnest(range(1, len(toks))) AS i
        FROM (SELECT k, week, title_toks AS toks FROM texts UNION ALL SELECT k, week, summary_toks FROM texts)
    )
),
counts AS (SELECT week, phrase, count(*) AS a FROM used GROUP BY ALL),
totals AS (SELECT week, count(*) AS n FROM texts GROUP BY week),
compared AS (
    SELECT c.week, c.phrase, c.a, t.n,
           coalesce((SELECT sum(p.a) FROM counts p WHERE p.phrase = c.phrase AND p.week < c.week AND p.week >= c.week - 28), 0) AS b,
           (SELECT sum(p.n) FROM totals p WHERE p.week < c.week AND p.week >= c.week - 28) AS m
    FROM counts c
    JOIN totals t USING (week)
),
scored AS (
    SELECT *, round(2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END), 2)::DECIMAL(12, 2) AS score
    FROM compared
    WHERE m > 0 AND a * m > b * n
)
SELECT week, row_number() OVER w AS rank, phrase, a AS articles, b::BIGINT AS baseline_articles, score
FROM scored
WINDOW w AS (PARTITION BY week ORDER BY score DESC, a DESC, phrase)
QUALIFY row_number() OVER w <= 20
