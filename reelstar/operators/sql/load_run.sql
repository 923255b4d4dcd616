SELECT 'dim_media' AS table_name, count(*) AS rows FROM dm WHERE media_id IS NOT NULL AND length(media_id) <= 50
UNION ALL
SELECT 'dim_visitor', count(*) FROM dv
WHERE visitor_key IS NOT NULL AND NOT coalesce(length(visitor_key) > 200 OR length(created_at) > 50
      OR length(last_active_at) > 50 OR length(browser) > 100 OR length(browser_version) > 50
      OR length(platform) > 100 OR length(visitor_name) > 200 OR length(visitor_email) > 200, false)
UNION ALL
SELECT 'fact_engagement', count(*) FROM visitor_ok
WHERE NOT (coalesce(length(media_id) > 50, false) OR coalesce(length(visitor_key) > 200, false)
           OR coalesce(length(last_active_at) > 50, false))
