SELECT 'fact_engagement' AS folder, count(*) AS rows FROM visitor_ok
