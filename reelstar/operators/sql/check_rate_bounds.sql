SELECT 'play_rate_bounds' AS "check", count(*) FILTER (WHERE play_rate < 0 OR play_rate > 1) AS violations
FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn FROM media_ok
) WHERE rn = 1
