SELECT path,
  '{' || concat_ws(',',
    CASE WHEN load_count IS NOT NULL THEN '"load_count":' || CAST(load_count AS VARCHAR) END,
    CASE WHEN play_count IS NOT NULL THEN '"play_count":' || CAST(play_count AS VARCHAR) END,
    CASE WHEN play_rate IS NOT NULL THEN '"play_rate":' || CAST(play_rate AS VARCHAR) END,
    CASE WHEN hours_watched IS NOT NULL THEN '"hours_watched":' || CAST(hours_watched AS VARCHAR) END,
    CASE WHEN engagement IS NOT NULL THEN '"engagement":' || CAST(engagement AS VARCHAR) END,
    CASE WHEN visitor_count IS NOT NULL THEN '"visitors":' || CAST(visitor_count AS VARCHAR) END
  ) || '}' AS payload
FROM media_typed WHERE NOT corrupt
