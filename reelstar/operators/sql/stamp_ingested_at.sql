SELECT 'dim_media' AS table_name, :run_ts AS ingested_at, (SELECT count(*) FROM (SELECT DISTINCT media_id FROM media_ok)) AS rows
UNION ALL
SELECT 'dim_visitor_profile', :run_ts, (SELECT count(*) FROM (SELECT DISTINCT visitor_key FROM visitor_ok))
UNION ALL
SELECT 'fact_engagement', :run_ts, (SELECT count(*) FROM visitor_ok)
