WITH m AS (SELECT DISTINCT media_id, snapshot_ts FROM media_text),
     v AS (SELECT DISTINCT media_id, snapshot_ts FROM visitor_text)
SELECT m.media_id, max(m.snapshot_ts) AS last_run
FROM m JOIN v ON v.media_id = m.media_id AND v.snapshot_ts = m.snapshot_ts
WHERE m.media_id IN (SELECT media_id FROM ids)
GROUP BY m.media_id
