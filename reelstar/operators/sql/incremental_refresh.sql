SELECT 'dim_media' AS table_name, (SELECT count(*) FROM dm) AS rows
UNION ALL SELECT 'dim_visitor', (SELECT count(*) FROM dv)
UNION ALL SELECT 'fact_engagement', (SELECT count(*) FROM visitor_ok)
