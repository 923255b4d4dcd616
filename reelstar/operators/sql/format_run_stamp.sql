WITH p AS (
  SELECT DISTINCT path FROM (SELECT path FROM media_files UNION ALL SELECT path FROM visitor_lines)
), s AS (
  SELECT path,
         coalesce(nullif(regexp_extract(path, '(?:^|/)run=([0-9]{8}_[0-9]{6})(?:/|$)', 1), ''),
                  nullif(regexp_extract(path, '/([0-9]{8}_[0-9]{6})\.jsonl?$', 1), '')) AS stamp
  FROM p
), t AS (
  SELECT path, stamp, strptime(stamp || '+0000', '%Y%m%d_%H%M%S%z') AS snapshot_ts FROM s
)
SELECT path, stamp, snapshot_ts, strftime(timezone('UTC', snapshot_ts), '%Y-%m-%dT%H:%M:%S+00:00') AS iso FROM t
