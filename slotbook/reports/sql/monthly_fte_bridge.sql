WITH totals AS (
  SELECT source_db, school_id, person_id, date_trunc('month', service_date)::DATE AS service_month,
         coalesce(sum(fte), 0) AS total
  FROM (${daily_fte})
  GROUP BY ALL),
paired AS (
  SELECT coalesce(a.source_db, b.source_db) AS source_db,
         coalesce(a.school_id, b.school_id) AS school_id,
         coalesce(b.service_month, (a.service_month + INTERVAL 1 MONTH)::DATE) AS service_month,
         a.total AS earlier, b.total AS later
  FROM totals a
  FULL JOIN totals b
    ON a.source_db = b.source_db AND a.school_id = b.school_id
   AND a.person_id IS NOT DISTINCT FROM b.person_id
   AND a.service_month + INTERVAL 1 MONTH = b.service_month)
SELECT source_db, school_id, service_month,
       coalesce(sum(earlier), 0)::DECIMAL(18, 2) AS previous_fte,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(18, 2) AS joined_fte,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(18, 2) AS left_fte,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DECIMAL(18, 2) AS increase_fte,
       coalesce(sum(earlier - later) FILTER (later < earlier), 0)::DECIMAL(18, 2) AS decrease_fte,
       coalesce(sum(later), 0)::DECIMAL(18, 2) AS current_fte
FROM paired
GROUP BY ALL
