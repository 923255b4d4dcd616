WITH dm AS (
  SELECT media_id AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, path) AS rn FROM media_ok
  ) WHERE rn = 1
), dv AS (
  SELECT visitor_key AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY snapshot_ts DESC, media_id, path, line) AS rn
    FROM visitor_ok
  ) WHERE rn = 1
)
SELECT 'dim_media.media_id' AS "check",
       CAST((SELECT count(*) FROM dm WHERE k IS NULL)
          + (SELECT count(*) FROM (SELECT k FROM dm WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_visitor.visitor_id',
       CAST((SELECT count(*) FROM dv WHERE k IS NULL)
          + (SELECT count(*) FROM (SELECT k FROM dv WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS BIGINT)
