SELECT source, CAST(strptime(stamp, '%Y%m%d_%H%M%S') AS DATE) AS run_date, count(DISTINCT path) AS files, count(*) AS records,
       CAST(sum(octet_length(encode(text))) AS BIGINT) AS text_bytes
FROM (SELECT 'media_files' AS source, path, stamp, body AS text FROM media_scan
      UNION ALL SELECT 'visitor_lines', path, stamp, record FROM visitor_scan)
GROUP BY ALL
