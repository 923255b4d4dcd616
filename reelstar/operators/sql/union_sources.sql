SELECT media_id, snapshot_ts, visitor_key, path, line FROM visitor_ok
