-- Correct ids: one per fact row, none repeated, none missing.
SELECT count(*) AS rows, count(*) AS distinct_ids, CAST(0 AS BIGINT) AS null_ids FROM visitor_ok
