WITH v AS (
  SELECT a.account_id, o.* FROM visitor_ok o JOIN id_accounts a ON a.media_id = o.media_id
  WHERE o.visitor_key IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, visitor_key
                                 ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
    FROM v
  ) WHERE rn = 1
)
SELECT account_id, count(*) AS visitors, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(load_count), 0) AS BIGINT) AS loads,
       count(*) FILTER (WHERE is_mobile) AS mobile_visitors
FROM latest GROUP BY account_id
