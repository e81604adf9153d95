SELECT CASE grouping(service_month, source_db, school_id)
         WHEN 0 THEN 'school' WHEN 1 THEN 'tenant' WHEN 3 THEN 'month' ELSE 'total'
       END AS rollup_level,
       service_month, source_db, school_id,
       coalesce(sum(fte), 0)::DECIMAL(18, 2) AS fte_sum,
       count(DISTINCT child) FILTER (person_id IS NOT NULL) AS children,
       count(DISTINCT service_date) AS service_days,
       fte_sum::DOUBLE / service_days AS avg_daily_fte
FROM (SELECT *, date_trunc('month', service_date)::DATE AS service_month,
             (source_db, person_id) AS child
      FROM (${daily_fte}))
GROUP BY ROLLUP (service_month, source_db, school_id)
HAVING count(*) > 0
