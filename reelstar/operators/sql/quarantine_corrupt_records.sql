SELECT 'media_files' AS source, path, CAST(NULL AS BIGINT) AS line, body AS text FROM media_text WHERE corrupt
UNION ALL
SELECT 'visitor_lines' AS source, path, line, record AS text FROM visitor_text WHERE corrupt
