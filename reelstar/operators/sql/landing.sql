-- Shared CTEs over the landing tables (DuckDB dialect): lineage from paths,
-- exactly-one-object checks, raw fields as text, and the typing rules.
ids AS (
  SELECT DISTINCT media_id FROM media_list WHERE media_id IS NOT NULL AND media_id <> ''
),
id_accounts AS (
  SELECT media_id, account_id, min(added_at) AS added_at
  FROM media_list WHERE media_id IS NOT NULL AND media_id <> ''
  GROUP BY media_id, account_id
),
mf AS (
  SELECT DISTINCT path, body, modified_at FROM media_files
),
media_scan AS (
  SELECT
    path, body, modified_at,
    coalesce(nullif(regexp_extract(path, '(?:^|/)media_id=([^/]+)/', 1), ''),
             nullif(regexp_extract(path, '(?:^|/)(?:media|visitors)/([^/=]+)/[^/]+$', 1), '')) AS media_id,
    coalesce(nullif(regexp_extract(path, '(?:^|/)run=([0-9]{8}_[0-9]{6})(?:/|$)', 1), ''),
             nullif(regexp_extract(path, '/([0-9]{8}_[0-9]{6})\.jsonl?$', 1), '')) AS stamp,
    NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND regexp_matches(body, '\}\s*$') END, false) AS corrupt
  FROM mf
),
media_text AS (
  SELECT
    path, media_id, strptime(stamp || '+0000', '%Y%m%d_%H%M%S%z') AS snapshot_ts, modified_at, corrupt, body,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.load_count') END AS load_count,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.play_count') END AS play_count,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.play_rate') END AS play_rate,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.hours_watched') END AS hours_watched,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.engagement') END AS engagement,
    CASE WHEN NOT corrupt THEN json_extract_string(body, '$.visitors') END AS visitors
  FROM media_scan
),
media_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(load_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(load_count AS DOUBLE) END AS load_count_d,
    CASE WHEN regexp_full_match(play_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(play_count AS DOUBLE) END AS play_count_d,
    CASE WHEN regexp_full_match(visitors, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(visitors AS DOUBLE) END AS visitors_d,
    CASE WHEN regexp_full_match(play_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(play_rate AS DOUBLE) END AS play_rate_d,
    CASE WHEN regexp_full_match(hours_watched, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(hours_watched AS DOUBLE) END AS hours_watched_d,
    CASE WHEN regexp_full_match(engagement, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(engagement AS DOUBLE) END AS engagement_d
  FROM media_text
),
media_typed AS (
  SELECT path, media_id, snapshot_ts, modified_at, corrupt,
    CASE WHEN load_count_d > -2147483649 AND load_count_d < 2147483648 THEN CAST(trunc(load_count_d) AS INTEGER) END AS load_count,
    CASE WHEN play_count_d > -2147483649 AND play_count_d < 2147483648 THEN CAST(trunc(play_count_d) AS INTEGER) END AS play_count,
    CASE WHEN visitors_d > -2147483649 AND visitors_d < 2147483648 THEN CAST(trunc(visitors_d) AS INTEGER) END AS visitor_count,
    CASE WHEN isfinite(play_rate_d) THEN play_rate_d END AS play_rate,
    CASE WHEN isfinite(hours_watched_d) THEN hours_watched_d END AS hours_watched,
    CASE WHEN isfinite(engagement_d) THEN engagement_d END AS engagement,
    load_count AS load_count_text, play_count AS play_count_text, visitors AS visitors_text,
    play_rate AS play_rate_text, hours_watched AS hours_watched_text, engagement AS engagement_text
  FROM media_num
),
media_ok AS (
  SELECT * FROM media_typed WHERE NOT corrupt AND media_id IN (SELECT media_id FROM ids)
),
vl AS (
  SELECT DISTINCT path, line, record, modified_at FROM visitor_lines
),
visitor_scan AS (
  SELECT
    path, line, record, modified_at,
    coalesce(nullif(regexp_extract(path, '(?:^|/)media_id=([^/]+)/', 1), ''),
             nullif(regexp_extract(path, '(?:^|/)(?:media|visitors)/([^/=]+)/[^/]+$', 1), '')) AS media_id,
    coalesce(nullif(regexp_extract(path, '(?:^|/)run=([0-9]{8}_[0-9]{6})(?:/|$)', 1), ''),
             nullif(regexp_extract(path, '/([0-9]{8}_[0-9]{6})\.jsonl?$', 1), '')) AS stamp,
    NOT coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' AND regexp_matches(record, '\}\s*$') END, false) AS corrupt
  FROM vl
),
visitor_text AS (
  SELECT
    path, line, media_id, strptime(stamp || '+0000', '%Y%m%d_%H%M%S%z') AS snapshot_ts, modified_at, corrupt, record,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.visitor_key') END AS visitor_key,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.created_at') END AS created_at,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.last_active_at') END AS last_active_at,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.load_count') END AS load_count,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.play_count') END AS play_count,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.ip') END AS ip,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.country') END AS country,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.browser') END AS browser,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.browser_version') END AS browser_version,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.platform') END AS platform,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.is_mobile') END AS is_mobile,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.visitor_name') END AS visitor_name,
    CASE WHEN NOT corrupt THEN json_extract_string(record, '$.visitor_email') END AS visitor_email
  FROM visitor_scan
),
visitor_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(load_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(load_count AS DOUBLE) END AS load_count_d,
    CASE WHEN regexp_full_match(play_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(play_count AS DOUBLE) END AS play_count_d
  FROM visitor_text
),
visitor_typed AS (
  SELECT path, line, media_id, snapshot_ts, modified_at, corrupt,
    visitor_key, created_at, last_active_at, ip, country, browser, browser_version, platform,
    visitor_name, visitor_email,
    load_count AS load_count_text, play_count AS play_count_text, is_mobile AS is_mobile_text,
    CASE WHEN load_count_d > -2147483649 AND load_count_d < 2147483648 THEN CAST(trunc(load_count_d) AS INTEGER) END AS load_count,
    CASE WHEN play_count_d > -2147483649 AND play_count_d < 2147483648 THEN CAST(trunc(play_count_d) AS INTEGER) END AS play_count,
    CASE lower(is_mobile) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mobile,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)') AND substr(created_at, 1, 4) <> '0000'
         THEN TRY_CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM visitor_num
),
visitor_ok AS (
  SELECT * FROM visitor_typed WHERE NOT corrupt AND media_id IN (SELECT media_id FROM ids)
),
dm AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn FROM media_ok
  ) WHERE rn = 1
),
dv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
    FROM visitor_ok
  ) WHERE rn = 1
)
