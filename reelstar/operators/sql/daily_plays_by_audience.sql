WITH snapshots AS (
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
),
runs AS (
  SELECT account_id, run_date, lag(run_date) OVER (PARTITION BY account_id ORDER BY run_date) AS previous,
         min(run_date) OVER (PARTITION BY account_id) AS began
  FROM (SELECT DISTINCT account_id, run_date FROM snapshots)
),
gains AS (
  SELECT s.account_id, s.run_date, v.country, v.platform, v.is_mobile,
         CASE WHEN s.play_count IS NULL THEN 0 WHEN p.play_count IS NOT NULL THEN CAST(s.play_count AS BIGINT) - p.play_count
              WHEN v.date >= r.began THEN s.play_count ELSE 0 END AS gain
  FROM snapshots s JOIN runs r USING (account_id, run_date) JOIN dv v ON v.visitor_key = s.visitor_id
  LEFT JOIN snapshots p ON p.account_id = s.account_id AND p.visitor_id = s.visitor_id AND p.run_date = r.previous
)
SELECT account_id, run_date, country, platform, is_mobile, count(*) AS visitors, CAST(sum(gain) AS BIGINT) AS plays
FROM gains WHERE gain <> 0 GROUP BY ALL
