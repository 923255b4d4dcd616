SELECT media_id, path, snapshot_ts FROM (
  SELECT media_id, path, snapshot_ts,
         row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn
  FROM media_ok
) WHERE rn = 1
