WITH ing AS (SELECT strftime(timezone('UTC', :run_ts), '%Y-%m-%d %H:%M:%S') AS t)
SELECT 'dim_media' AS table_name, 'media_id' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(media_id) > 50) AS violations FROM dm
UNION ALL SELECT 'dim_media', 'ingested_at', 50, count(*) FILTER (WHERE length((SELECT t FROM ing)) > 50) FROM dm
UNION ALL SELECT 'dim_visitor', 'visitor_id', 200, count(*) FILTER (WHERE length(visitor_key) > 200) FROM dv
UNION ALL SELECT 'dim_visitor', 'first_seen_at', 50, count(*) FILTER (WHERE length(created_at) > 50) FROM dv
UNION ALL SELECT 'dim_visitor', 'last_active_at', 50, count(*) FILTER (WHERE length(last_active_at) > 50) FROM dv
UNION ALL SELECT 'dim_visitor', 'browser', 100, count(*) FILTER (WHERE length(browser) > 100) FROM dv
UNION ALL SELECT 'dim_visitor', 'browser_version', 50, count(*) FILTER (WHERE length(browser_version) > 50) FROM dv
UNION ALL SELECT 'dim_visitor', 'platform', 100, count(*) FILTER (WHERE length(platform) > 100) FROM dv
UNION ALL SELECT 'dim_visitor', 'visitor_name', 200, count(*) FILTER (WHERE length(visitor_name) > 200) FROM dv
UNION ALL SELECT 'dim_visitor', 'visitor_email', 200, count(*) FILTER (WHERE length(visitor_email) > 200) FROM dv
UNION ALL SELECT 'dim_visitor', 'ingested_at', 50, count(*) FILTER (WHERE length((SELECT t FROM ing)) > 50) FROM dv
UNION ALL SELECT 'fact_engagement', 'media_id', 50, count(*) FILTER (WHERE length(media_id) > 50) FROM visitor_ok
UNION ALL SELECT 'fact_engagement', 'visitor_id', 200, count(*) FILTER (WHERE length(visitor_key) > 200) FROM visitor_ok
UNION ALL SELECT 'fact_engagement', 'date', 50, count(*) FILTER (WHERE length(strftime(date, '%Y-%m-%d')) > 50) FROM visitor_ok
UNION ALL SELECT 'fact_engagement', 'last_active_at', 50, count(*) FILTER (WHERE length(last_active_at) > 50) FROM visitor_ok
UNION ALL SELECT 'fact_engagement', 'ingested_at', 50, count(*) FILTER (WHERE length((SELECT t FROM ing)) > 50) FROM visitor_ok
