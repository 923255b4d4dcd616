WITH f AS (
  SELECT 'media_files' AS source, path, max(modified_at) AS modified_at FROM media_files GROUP BY path
  UNION ALL
  SELECT 'visitor_lines', path, max(modified_at) FROM visitor_lines GROUP BY path
), s AS (
  SELECT source, path,
         strptime(coalesce(nullif(regexp_extract(path, '(?:^|/)run=([0-9]{8}_[0-9]{6})(?:/|$)', 1), ''),
                           nullif(regexp_extract(path, '/([0-9]{8}_[0-9]{6})\.jsonl?$', 1), '')) || '+0000',
                  '%Y%m%d_%H%M%S%z') AS snapshot_ts,
         modified_at
  FROM f
)
SELECT source, path, snapshot_ts, modified_at,
       (epoch_us(modified_at) - epoch_us(snapshot_ts)) / 3600000000.0 AS hours_late
FROM s WHERE (epoch_us(modified_at) - epoch_us(snapshot_ts)) / 3600000000.0 > 24
