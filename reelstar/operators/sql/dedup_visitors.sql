SELECT visitor_key, media_id, path, line, snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
  FROM visitor_ok
) WHERE rn = 1
