SELECT date, media_id, count(*) AS visitors,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(load_count), 0) AS BIGINT) AS loads
FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id, visitor_key ORDER BY snapshot_ts DESC, line, path) AS rn
  FROM visitor_ok
) WHERE rn = 1
GROUP BY date, media_id
