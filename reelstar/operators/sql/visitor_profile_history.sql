WITH states AS (
  SELECT visitor_key, snapshot_ts, row(ip, country, browser, browser_version, platform, is_mobile, visitor_name, visitor_email) AS profile,
         ip, country, browser, browser_version, platform, is_mobile, visitor_name, visitor_email
  FROM visitor_ok WHERE visitor_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visitor_key, snapshot_ts ORDER BY media_id, path, line) = 1
),
changes AS (
  SELECT * FROM states
  WINDOW t AS (PARTITION BY visitor_key ORDER BY snapshot_ts)
  QUALIFY row_number() OVER t = 1 OR profile IS DISTINCT FROM lag(profile) OVER t
)
SELECT visitor_key AS visitor_id, snapshot_ts AS valid_from, lead(snapshot_ts) OVER (PARTITION BY visitor_key ORDER BY snapshot_ts) AS valid_to,
       ip AS ip_address, country, browser, browser_version, platform, is_mobile, visitor_name, visitor_email
FROM changes
