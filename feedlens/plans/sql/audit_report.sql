-- Failing-row counts of the 29 data tests over the built tables.
-- include: _staged_rss
,
-- include: _article_labels
,
t_articles AS (
    SELECT md5(link) AS clean_id, link, published_at, title FROM kept
),
t_dim_source AS (
    SELECT DISTINCT md5(source) AS source_id, source AS source_name FROM kept WHERE source IS NOT NULL
),
t_dim_date AS (
    SELECT DISTINCT (year(published_at) * 10000 + month(published_at) * 100 + day(published_at))::INT AS date_key,
           published_at::DATE AS full_date
    FROM kept
),
t_article_events AS (
    SELECT md5(coalesce(link, '') || '-' || strftime(published_at, '%Y-%m-%d %H:%M:%S.%f')) AS event_id,
           CASE WHEN source IS NOT NULL THEN md5(source) END AS source_id,
           (year(published_at) * 10000 + month(published_at) * 100 + day(published_at))::INT AS date_key,
           published_at, load_utc AS load_timestamp
    FROM kept
),
computed_daily AS (
    SELECT published_at::DATE AS date,
           count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1
),
t_daily_sentiment AS (
    SELECT date, positive_count, neutral_count, negative_count, total_count FROM stored_trends
    UNION ALL
    SELECT * FROM computed_daily
    WHERE date > (SELECT coalesce(max(date), DATE '1900-01-01') FROM stored_trends)
),
computed_overall AS (
    SELECT published_at::DATE AS date, source_id,
           strftime(published_at::DATE, '%Y-%m-%d') || '_' || source_id AS date_source,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'positive')::BIGINT AS positive_count,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'neutral')::BIGINT AS neutral_count,
           count(*) FILTER (WHERE coalesce(label, summary_label) = 'negative')::BIGINT AS negative_count,
           count(*)::BIGINT AS total_count
    FROM labelled
    GROUP BY 1, 2
),
t_overall_sentiment AS (
    SELECT date, source_id, total_count FROM stored_overall
    UNION ALL
    SELECT date, source_id, total_count FROM computed_overall
    WHERE date_source > (SELECT coalesce(max(date_source), '1900-01-01_0') FROM stored_overall)
)
SELECT 'articles' AS table_name, 'clean_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE clean_id IS NULL)::BIGINT AS failures FROM t_articles
UNION ALL
SELECT 'articles' AS table_name, 'link' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE link IS NULL)::BIGINT AS failures FROM t_articles
UNION ALL
SELECT 'articles' AS table_name, 'published_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE published_at IS NULL)::BIGINT AS failures FROM t_articles
UNION ALL
SELECT 'articles' AS table_name, 'title' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE title IS NULL)::BIGINT AS failures FROM t_articles
UNION ALL
SELECT 'articles', 'clean_id', 'unique', (SELECT count(*) FROM (SELECT clean_id FROM t_articles WHERE clean_id IS NOT NULL GROUP BY clean_id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'articles', 'link', 'unique', (SELECT count(*) FROM (SELECT link FROM t_articles WHERE link IS NOT NULL GROUP BY link HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'dim_source' AS table_name, 'source_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE source_id IS NULL)::BIGINT AS failures FROM t_dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'source_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE source_name IS NULL)::BIGINT AS failures FROM t_dim_source
UNION ALL
SELECT 'dim_source', 'source_id', 'unique', (SELECT count(*) FROM (SELECT source_id FROM t_dim_source WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS failures FROM t_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL)::BIGINT AS failures FROM t_dim_date
UNION ALL
SELECT 'dim_date', 'date_key', 'unique', (SELECT count(*) FROM (SELECT date_key FROM t_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'article_events' AS table_name, 'event_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failures FROM t_article_events
UNION ALL
SELECT 'article_events' AS table_name, 'source_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE source_id IS NULL)::BIGINT AS failures FROM t_article_events
UNION ALL
SELECT 'article_events' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS failures FROM t_article_events
UNION ALL
SELECT 'article_events' AS table_name, 'published_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE published_at IS NULL)::BIGINT AS failures FROM t_article_events
UNION ALL
SELECT 'article_events' AS table_name, 'load_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE load_timestamp IS NULL)::BIGINT AS failures FROM t_article_events
UNION ALL
SELECT 'article_events', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM t_article_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'article_events', 'source_id', 'relationships', count(*)::BIGINT FROM t_article_events WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM t_dim_source WHERE source_id IS NOT NULL)
UNION ALL
SELECT 'article_events', 'date_key', 'relationships', count(*)::BIGINT FROM t_article_events WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM t_dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'daily_sentiment' AS table_name, 'date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date IS NULL)::BIGINT AS failures FROM t_daily_sentiment
UNION ALL
SELECT 'daily_sentiment' AS table_name, 'total_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_count IS NULL)::BIGINT AS failures FROM t_daily_sentiment
UNION ALL
SELECT 'daily_sentiment' AS table_name, 'positive_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE positive_count IS NULL)::BIGINT AS failures FROM t_daily_sentiment
UNION ALL
SELECT 'daily_sentiment' AS table_name, 'neutral_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE neutral_count IS NULL)::BIGINT AS failures FROM t_daily_sentiment
UNION ALL
SELECT 'daily_sentiment' AS table_name, 'negative_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE negative_count IS NULL)::BIGINT AS failures FROM t_daily_sentiment
UNION ALL
SELECT 'daily_sentiment', 'date', 'unique', (SELECT count(*) FROM (SELECT date FROM t_daily_sentiment WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'overall_sentiment' AS table_name, 'date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date IS NULL)::BIGINT AS failures FROM t_overall_sentiment
UNION ALL
SELECT 'overall_sentiment' AS table_name, 'source_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE source_id IS NULL)::BIGINT AS failures FROM t_overall_sentiment
UNION ALL
SELECT 'overall_sentiment' AS table_name, 'total_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_count IS NULL)::BIGINT AS failures FROM t_overall_sentiment
