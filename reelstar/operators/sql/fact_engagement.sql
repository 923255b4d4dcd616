-- engagement_id is open (unique, otherwise free); compared without it.
SELECT media_id, visitor_key AS visitor_id, date, play_count, load_count, last_active_at,
       :run_ts AS ingested_at, snapshot_ts
FROM visitor_ok
