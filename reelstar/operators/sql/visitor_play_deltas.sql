WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_key, snapshot_ts ORDER BY media_id, path, line) AS rn
    FROM visitor_ok WHERE visitor_key IS NOT NULL
  ) WHERE rn = 1
)
SELECT visitor_key, snapshot_ts, play_count,
       TRY_CAST(CAST(play_count AS BIGINT) - lag(play_count) OVER (PARTITION BY visitor_key ORDER BY snapshot_ts) AS INTEGER)
         AS plays_gained
FROM s
