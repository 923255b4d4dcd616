-- engagement_id is open (unique, otherwise free); compared without it.
SELECT media_id, visitor_key AS visitor_id, date, play_count, load_count, last_active_at,
       :run_ts AS ingested_at, snapshot_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id, visitor_key ORDER BY snapshot_ts DESC, line, path) AS rn
  FROM visitor_ok
) WHERE rn = 1
