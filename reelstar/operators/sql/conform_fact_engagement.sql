SELECT media_id, visitor_key AS visitor_id, strftime(date, '%Y-%m-%d') AS date, load_count, play_count,
       last_active_at, strftime(timezone('UTC', :run_ts), '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM visitor_ok
