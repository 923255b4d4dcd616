WITH ing AS (SELECT strftime(timezone('UTC', :run_ts), '%Y-%m-%d %H:%M:%S') AS t),
m AS (
  SELECT media_id IS NULL OR length(media_id) > 50 OR length((SELECT t FROM ing)) > 50 AS bad FROM dm
), v AS (
  SELECT visitor_key IS NULL OR coalesce(length(visitor_key) > 200 OR length(created_at) > 50
         OR length(last_active_at) > 50 OR length(browser) > 100 OR length(browser_version) > 50
         OR length(platform) > 100 OR length(visitor_name) > 200 OR length(visitor_email) > 200, false)
         OR length((SELECT t FROM ing)) > 50 AS bad
  FROM dv
), f AS (
  SELECT coalesce(length(media_id) > 50, false) OR coalesce(length(visitor_key) > 200, false)
         OR coalesce(length(last_active_at) > 50, false) OR length((SELECT t FROM ing)) > 50 AS bad
  FROM visitor_ok
)
SELECT 'dim_media' AS table_name, count(*) FILTER (WHERE NOT bad) AS loaded, count(*) FILTER (WHERE bad) AS rejected FROM m
UNION ALL SELECT 'dim_visitor', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM v
UNION ALL SELECT 'fact_engagement', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM f
