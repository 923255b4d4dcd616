SELECT path, media_id, snapshot_ts, load_count, play_count, play_rate, hours_watched, engagement, visitors, corrupt
FROM media_text
