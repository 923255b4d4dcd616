SELECT path, line, created_at, date FROM visitor_typed WHERE NOT corrupt
