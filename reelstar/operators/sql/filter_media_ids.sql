SELECT media_id, account_id, added_at FROM id_accounts
