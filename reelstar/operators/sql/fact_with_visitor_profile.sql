SELECT f.media_id, f.visitor_key AS visitor_id, f.snapshot_ts, f.date, f.play_count, f.load_count,
       d.browser, d.platform, d.country, d.is_mobile
FROM visitor_ok f LEFT JOIN dv d ON d.visitor_key = f.visitor_key
