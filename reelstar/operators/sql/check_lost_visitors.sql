WITH seen AS (
  SELECT DISTINCT account_id, v.media_id, snapshot_ts, visitor_key
  FROM visitor_ok v JOIN id_accounts a ON a.media_id = v.media_id WHERE visitor_key IS NOT NULL
),
snapshots AS (
  SELECT DISTINCT account_id, v.media_id, snapshot_ts FROM visitor_text v JOIN id_accounts a ON a.media_id = v.media_id
),
earlier AS (
  SELECT DISTINCT s.account_id, s.media_id, s.snapshot_ts, e.visitor_key
  FROM snapshots s JOIN seen e ON e.account_id = s.account_id AND e.snapshot_ts < s.snapshot_ts
)
SELECT e.account_id, e.media_id, e.snapshot_ts, count(*) AS expected, count(*) FILTER (s.visitor_key IS NULL) AS lost
FROM earlier e LEFT JOIN seen s
  ON s.account_id = e.account_id AND s.media_id = e.media_id AND s.snapshot_ts = e.snapshot_ts AND s.visitor_key = e.visitor_key
GROUP BY ALL HAVING lost > 0
