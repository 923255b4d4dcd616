WITH active AS (
  SELECT DISTINCT account_id, visitor_key, CASE WHEN regexp_matches(last_active_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)') AND substr(last_active_at, 1, 4) <> '0000'
                           THEN TRY_CAST(try_strptime(substr(last_active_at, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM visitor_ok v JOIN id_accounts a ON a.media_id = v.media_id WHERE visitor_key IS NOT NULL
),
calendar AS (
  SELECT DISTINCT account_id, CAST(a.day + CAST(d AS INTEGER) AS DATE) AS date
  FROM (SELECT DISTINCT account_id, day FROM active WHERE day IS NOT NULL) a, range(30) r(d)
)
SELECT c.account_id, c.date, count(DISTINCT visitor_key) FILTER (day = c.date) AS active_1d,
       count(DISTINCT visitor_key) FILTER (day > c.date - 7) AS active_7d, count(DISTINCT visitor_key) AS active_30d
FROM calendar c JOIN active a ON a.account_id = c.account_id AND a.day <= c.date AND a.day > c.date - 30
WHERE c.date <= (SELECT max(day) FROM active m WHERE m.account_id = c.account_id)
GROUP BY c.account_id, c.date
