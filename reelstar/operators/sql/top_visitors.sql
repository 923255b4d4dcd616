WITH d AS (
  SELECT visitor_key AS visitor_id, browser, platform, play_count FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
    FROM visitor_ok
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC NULLS LAST, visitor_id ASC NULLS LAST) AS INTEGER) AS rank,
       visitor_id, browser, platform, play_count
FROM d
QUALIFY rank <= 5
