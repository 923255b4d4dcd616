SELECT media_id, play_count, play_rate, hours_watched AS total_watch_time, engagement AS avg_engagement_rate,
       visitor_count, load_count, strftime(timezone('UTC', :run_ts), '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM dm
