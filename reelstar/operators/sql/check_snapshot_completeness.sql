WITH m AS (SELECT DISTINCT media_id, snapshot_ts FROM media_text),
     v AS (SELECT DISTINCT media_id, snapshot_ts FROM visitor_text)
SELECT coalesce(m.media_id, v.media_id) AS media_id, coalesce(m.snapshot_ts, v.snapshot_ts) AS snapshot_ts,
       m.media_id IS NOT NULL AS has_media_file, v.media_id IS NOT NULL AS has_visitor_file
FROM m FULL OUTER JOIN v ON m.media_id = v.media_id AND m.snapshot_ts = v.snapshot_ts
WHERE (m.media_id IS NULL) <> (v.media_id IS NULL)
