WITH m AS (SELECT * FROM media_typed WHERE NOT corrupt),
     v AS (SELECT * FROM visitor_typed WHERE NOT corrupt)
SELECT 'media_files' AS source, 'load_count' AS field, count(*) FILTER (WHERE load_count_text IS NOT NULL AND load_count IS NULL) AS failures FROM m
UNION ALL SELECT 'media_files', 'play_count', count(*) FILTER (WHERE play_count_text IS NOT NULL AND play_count IS NULL) FROM m
UNION ALL SELECT 'media_files', 'visitors', count(*) FILTER (WHERE visitors_text IS NOT NULL AND visitor_count IS NULL) FROM m
UNION ALL SELECT 'media_files', 'play_rate', count(*) FILTER (WHERE play_rate_text IS NOT NULL AND play_rate IS NULL) FROM m
UNION ALL SELECT 'media_files', 'hours_watched', count(*) FILTER (WHERE hours_watched_text IS NOT NULL AND hours_watched IS NULL) FROM m
UNION ALL SELECT 'media_files', 'engagement', count(*) FILTER (WHERE engagement_text IS NOT NULL AND engagement IS NULL) FROM m
UNION ALL SELECT 'visitor_lines', 'load_count', count(*) FILTER (WHERE load_count_text IS NOT NULL AND load_count IS NULL) FROM v
UNION ALL SELECT 'visitor_lines', 'play_count', count(*) FILTER (WHERE play_count_text IS NOT NULL AND play_count IS NULL) FROM v
UNION ALL SELECT 'visitor_lines', 'is_mobile', count(*) FILTER (WHERE is_mobile_text IS NOT NULL AND is_mobile IS NULL) FROM v
UNION ALL SELECT 'visitor_lines', 'created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND date IS NULL) FROM v
