WITH t AS (
  SELECT path, record, count(DISTINCT line) AS n FROM visitor_text WHERE NOT corrupt GROUP BY path, record
)
SELECT path, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeated
FROM t GROUP BY path HAVING sum(n - 1) > 0
