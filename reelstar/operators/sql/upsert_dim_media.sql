SELECT media_id, play_count, play_rate, hours_watched AS total_watch_time, engagement AS avg_engagement_rate,
       visitor_count, load_count,
       CASE WHEN media_id IN (SELECT media_id FROM media_ok WHERE snapshot_ts > TIMESTAMPTZ '2025-03-20 00:00:00+00')
            THEN :run_ts2 ELSE :run_ts END AS ingested_at,
       snapshot_ts
FROM dm
