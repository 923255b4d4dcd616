SELECT path, line, media_id, snapshot_ts, visitor_key, created_at, last_active_at, load_count, play_count, ip,
       country, browser, browser_version, platform, is_mobile, visitor_name, visitor_email, corrupt
FROM visitor_text
