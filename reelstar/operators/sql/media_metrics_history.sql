WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id, snapshot_ts ORDER BY path) AS rn FROM media_ok
  ) WHERE rn = 1
)
SELECT media_id, snapshot_ts, load_count, play_count, visitor_count, play_rate, hours_watched, engagement,
       TRY_CAST(CAST(play_count AS BIGINT) - lag(play_count) OVER (PARTITION BY media_id ORDER BY snapshot_ts) AS INTEGER)
         AS plays_gained
FROM s
