SELECT visitor_key AS visitor_id, ip AS ip_address, country, created_at AS first_seen_at, last_active_at,
       load_count, play_count, browser, browser_version, platform, is_mobile, visitor_name, visitor_email,
       CASE WHEN EXISTS (SELECT 1 FROM visitor_ok v2
                         WHERE v2.visitor_key IS NOT DISTINCT FROM dv.visitor_key
                           AND v2.snapshot_ts > TIMESTAMPTZ '2025-03-20 00:00:00+00')
            THEN :run_ts2 ELSE :run_ts END AS ingested_at,
       snapshot_ts
FROM dv
