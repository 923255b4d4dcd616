WITH loaded AS (
  SELECT visitor_key AS visitor_id, browser, platform, play_count FROM dv
  WHERE visitor_key IS NOT NULL AND NOT coalesce(length(visitor_key) > 200 OR length(created_at) > 50
        OR length(last_active_at) > 50 OR length(browser) > 100 OR length(browser_version) > 50
        OR length(platform) > 100 OR length(visitor_name) > 200 OR length(visitor_email) > 200, false)
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC NULLS LAST, visitor_id ASC NULLS LAST) AS INTEGER) AS rank,
       visitor_id, browser, platform, play_count
FROM loaded
QUALIFY rank <= 5
