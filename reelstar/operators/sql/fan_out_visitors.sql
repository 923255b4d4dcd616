WITH v AS (
  SELECT DISTINCT a.account_id, o.visitor_key
  FROM visitor_ok o JOIN id_accounts a ON a.media_id = o.media_id
  WHERE o.visitor_key IS NOT NULL
)
SELECT v.account_id, a.media_id, v.visitor_key AS visitor_id
FROM v JOIN id_accounts a ON a.account_id = v.account_id
