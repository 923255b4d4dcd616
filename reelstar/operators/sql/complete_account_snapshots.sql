WITH recs AS (
  SELECT account_id, visitor_key, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, snapshot_ts, v.media_id, path, line, play_count, load_count
  FROM visitor_ok v JOIN id_accounts a ON a.media_id = v.media_id WHERE visitor_key IS NOT NULL
)
SELECT r.account_id, d.day AS run_date, visitor_key AS visitor_id,
       first(play_count ORDER BY snapshot_ts DESC, media_id, path, line) FILTER (play_count IS NOT NULL) AS play_count,
       first(load_count ORDER BY snapshot_ts DESC, media_id, path, line) FILTER (load_count IS NOT NULL) AS load_count,
       max(r.day) < d.day AS carried
FROM recs r JOIN (SELECT DISTINCT account_id, day FROM recs) d ON d.account_id = r.account_id AND r.day <= d.day
GROUP BY r.account_id, d.day, visitor_key
