WITH active AS (
  SELECT visitor_key, CASE WHEN regexp_matches(last_active_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)') AND substr(last_active_at, 1, 4) <> '0000'
                           THEN TRY_CAST(try_strptime(substr(last_active_at, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM visitor_ok
),
cohort AS (SELECT visitor_key, date AS cohort_date FROM dv WHERE visitor_key IS NOT NULL AND date IS NOT NULL),
days AS (
  SELECT visitor_key, cohort_date, cohort_date AS day FROM cohort
  UNION SELECT visitor_key, cohort_date, day FROM cohort JOIN active USING (visitor_key) WHERE day > cohort_date
)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_since, count(*) AS active_visitors,
       (SELECT count(*) FROM cohort c WHERE c.cohort_date = days.cohort_date) AS cohort_visitors
FROM days GROUP BY cohort_date, day
