-- Publish instants of staged entries (load time when unreadable), with the publisher's
-- wall clock; reads a `staged` table of (id, load_utc, title, summary_html, link, published,
-- source).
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
clock AS (
    SELECT *,
           CASE
               WHEN r.d <> '' AND list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], r.mon) > 0
                   THEN try_strptime(r.y || '-' || lpad(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], r.mon)::VARCHAR, 2, '0')
                                     || '-' || lpad(r.d, 2, '0') || ' ' || r.hh || ':' || r.mi || ':' || r.ss,
                                     '%Y-%m-%d %H:%M:%S')
               WHEN i.y <> ''
                   THEN try_strptime(i.y || '-' || i.mo || '-' || i.d || ' ' || i.hh || ':' || i.mi || ':' || i.ss
                                     || '.' || rpad(coalesce(nullif(i.frac, ''), '0'), 6, '0'),
                                     '%Y-%m-%d %H:%M:%S.%f')
           END AS wall,
           CASE
               WHEN r.d <> '' THEN
                   CASE r.z WHEN 'GMT' THEN 0 WHEN 'UT' THEN 0 WHEN 'Z' THEN 0 WHEN 'EST' THEN -300
                            WHEN 'EDT' THEN -240 WHEN 'CST' THEN -360 WHEN 'CDT' THEN -300 WHEN 'MST' THEN -420
                            WHEN 'MDT' THEN -360 WHEN 'PST' THEN -480 WHEN 'PDT' THEN -420
                            ELSE (CASE WHEN substr(r.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                 * (try_cast(substr(r.z, 2, 2) AS INT) * 60 + try_cast(substr(r.z, 4, 2) AS INT))
                   END
               WHEN i.y <> '' THEN
                   CASE WHEN i.z = 'Z' THEN 0
                        ELSE (CASE WHEN substr(i.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                             * (try_cast(substr(i.z, 2, 2) AS INT) * 60 + try_cast(substr(i.z, 5, 2) AS INT))
                   END
           END AS offset_minutes
    FROM parts
),
entries AS (
    SELECT id, link, title, summary_html, source, load_utc,
           coalesce(wall - to_minutes(offset_minutes), load_utc) AS published_at,
           CASE WHEN wall - to_minutes(offset_minutes) IS NOT NULL THEN wall ELSE load_utc END AS published_local
    FROM clock
)
