-- engagement_id is open (unique, otherwise free); compared without it.
WITH s AS (
  SELECT nullif(regexp_extract(path, '(?:^|/)state/([^/]+)/last_run\.json$', 1), '') AS media_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '\}\s*$')
              THEN json_extract_string(body, '$.last_run') END AS t
  FROM run_state
), b AS (
  SELECT media_id, max(CASE WHEN regexp_matches(t, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(t AS TIMESTAMPTZ) END) AS last_run
  FROM s WHERE media_id IS NOT NULL GROUP BY media_id
)
SELECT v.media_id, v.visitor_key AS visitor_id, v.date, v.play_count, v.load_count, v.last_active_at,
       :run_ts AS ingested_at, v.snapshot_ts
FROM visitor_ok v LEFT JOIN b ON b.media_id = v.media_id
WHERE b.last_run IS NULL OR v.snapshot_ts > b.last_run
