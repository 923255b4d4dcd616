SELECT DISTINCT path, line, media_id, snapshot_ts, modified_at FROM visitor_text
