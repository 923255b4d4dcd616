SELECT path, media_id, snapshot_ts, load_count, play_count, visitor_count, play_rate, hours_watched, engagement
FROM media_typed WHERE NOT corrupt
