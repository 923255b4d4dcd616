SELECT media_id, play_count, play_rate, hours_watched AS total_watch_time, engagement AS avg_engagement_rate,
       visitor_count, load_count, :run_ts AS ingested_at, snapshot_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn FROM media_ok
) WHERE rn = 1
