SELECT 'dim_media' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT media_id FROM media_ok)) AS rows
UNION ALL
SELECT 'dim_visitor', (SELECT count(*) FROM (SELECT DISTINCT visitor_key FROM visitor_ok))
UNION ALL
SELECT 'fact_engagement', (SELECT count(*) FROM visitor_ok)
