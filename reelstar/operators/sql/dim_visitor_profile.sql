SELECT visitor_key AS visitor_id, ip AS ip_address, country, created_at AS first_seen_at, last_active_at,
       load_count, play_count, browser, browser_version, platform, is_mobile, visitor_name, visitor_email,
       :run_ts AS ingested_at, snapshot_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
  FROM visitor_ok
) WHERE rn = 1
