SELECT count(*) AS rows FROM visitor_ok
