-- The kept copy of a link is ranked by load time, integer id, title and summary; later ranking
-- keys only separate copies with the same title, so they cannot change the counts here.
WITH entries AS (
    SELECT id,
           load_timestamp,
           CASE WHEN json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.title') END AS title,
           CASE WHEN json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.summary') END AS summary,
           CASE WHEN json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.link') END AS link,
           CASE WHEN json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.source') END AS source
    FROM rss_staging
),
ranked AS (
    SELECT link, title,
           row_number() OVER (
               PARTITION BY link
               ORDER BY load_timestamp DESC, try_cast(id AS BIGINT) DESC NULLS LAST,
                        title DESC NULLS LAST, summary DESC NULLS LAST
           ) AS rn
    FROM entries
),
kept AS (SELECT link, title FROM ranked WHERE rn = 1)
SELECT e.source,
       count(*)::BIGINT AS messages,
       (count(DISTINCT e.link) + max(CASE WHEN e.link IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_links,
       (count(*) - count(DISTINCT e.link) - max(CASE WHEN e.link IS NULL THEN 1 ELSE 0 END))::BIGINT AS superseded,
       sum(CASE WHEN e.title IS DISTINCT FROM k.title THEN 1 ELSE 0 END)::BIGINT AS edited
FROM entries e
LEFT JOIN kept k ON e.link IS NOT DISTINCT FROM k.link
GROUP BY e.source
