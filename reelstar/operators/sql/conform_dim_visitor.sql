SELECT visitor_key AS visitor_id, created_at AS first_seen_at, last_active_at, load_count, play_count, browser,
       browser_version, platform, is_mobile, visitor_name, visitor_email,
       strftime(timezone('UTC', :run_ts), '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM dv
