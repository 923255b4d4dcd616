SELECT media_id, min(account_id) AS account_id, min(added_at) AS added_at
FROM id_accounts
WHERE media_id NOT IN (SELECT media_id FROM media_scan WHERE media_id IS NOT NULL)
GROUP BY media_id
