WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn FROM media_ok
  ) WHERE rn = 1
)
SELECT 'load_count' AS "check", count(*) FILTER (WHERE load_count IS NULL) AS violations FROM d
UNION ALL SELECT 'play_count', count(*) FILTER (WHERE play_count IS NULL) FROM d
UNION ALL SELECT 'play_rate', count(*) FILTER (WHERE play_rate IS NULL) FROM d
UNION ALL SELECT 'hours_watched', count(*) FILTER (WHERE hours_watched IS NULL) FROM d
UNION ALL SELECT 'engagement', count(*) FILTER (WHERE engagement IS NULL) FROM d
UNION ALL SELECT 'visitors', count(*) FILTER (WHERE visitor_count IS NULL) FROM d
