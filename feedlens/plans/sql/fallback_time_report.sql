-- A publish time is readable when it is RFC 822 (optional weekday, day, English month
-- abbreviation, four-digit year, HH:mm:ss, numeric or named zone) or ISO 8601 (date, T, time,
-- optional fraction, Z or +hh:mm) and names a real calendar date and clock time.
WITH staged AS (
    SELECT load_timestamp,
           CASE WHEN rss_entry IS NOT NULL AND json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.source') END AS source,
           CASE WHEN rss_entry IS NOT NULL AND json_valid(rss_entry) AND json_type(rss_entry) = 'OBJECT'
                THEN json_extract_string(rss_entry, '$.published') END AS published
    FROM rss_staging
),
parts AS (
    SELECT *,
           regexp_extract(
               regexp_replace(published, '^\s+|\s+$', '', 'g'),
               '^(?:[A-Za-z]{3},[ \t]*)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+(\d{2}):(\d{2}):(\d{2})[ \t]+([+-]\d{4}|GMT|UT|Z|EST|EDT|CST|CDT|MST|MDT|PST|PDT)$',
               ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'z']) AS r,
           regexp_extract(
               regexp_replace(published, '^\s+|\s+$', '', 'g'),
               '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6})\d*)?(Z|[+-]\d{2}:\d{2})$',
               ['y', 'mo', 'd', 'hh', 'mi', 'ss', 'frac', 'z']) AS i
    FROM staged
),
checked AS (
    SELECT source,
           load_timestamp,
           published,
           CASE
               WHEN r.d <> '' THEN
                   list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], r.mon) > 0
                   AND try_cast(r.y || '-' || lpad(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], r.mon)::VARCHAR, 2, '0')
                                || '-' || lpad(r.d, 2, '0') AS DATE) IS NOT NULL
                   AND try_cast(r.hh AS INT) < 24 AND try_cast(r.mi AS INT) < 60 AND try_cast(r.ss AS INT) < 60
               WHEN i.y <> '' THEN
                   try_cast(i.y || '-' || i.mo || '-' || i.d AS DATE) IS NOT NULL
                   AND try_cast(i.hh AS INT) < 24 AND try_cast(i.mi AS INT) < 60 AND try_cast(i.ss AS INT) < 60
               ELSE false
           END AS readable
    FROM parts
)
SELECT source,
       (load_timestamp AT TIME ZONE 'UTC')::DATE AS load_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE published IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE published IS NOT NULL AND NOT readable)::BIGINT AS unreadable,
       ((20000 * (count(*) FILTER (WHERE published IS NULL OR NOT readable)) + count(*))
            // (2 * count(*))) / 100.0 AS fallback_pct
FROM checked
GROUP BY source, load_date
