WITH months AS (
  SELECT source_db, school_id, date_trunc('month', service_date)::DATE AS service_month,
         coalesce(sum(fte), 0)::DECIMAL(18, 2) AS fte_sum
  FROM (${daily_fte})
  GROUP BY ALL)
SELECT source_db, service_month,
       (row_number() OVER (tenant_month ORDER BY fte_sum DESC, school_id))::INT AS school_rank,
       school_id,
       (SELECT min(school_name) FROM schools s
        WHERE s.source_db = m.source_db AND s.school_id = m.school_id) AS school_name,
       fte_sum,
       fte_sum::DOUBLE / nullif(sum(fte_sum) OVER tenant_month, 0)::DOUBLE AS tenant_share
FROM months m
WINDOW tenant_month AS (PARTITION BY source_db, service_month)
QUALIFY school_rank <= 3
