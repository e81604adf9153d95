WITH child_days AS (
  SELECT source_db, person_id, service_date, coalesce(sum(fte), 0) AS fte,
         coalesce(service_date - lag(service_date) OVER child > 14, true) AS opens
  FROM (${daily_fte})
  WHERE person_id IS NOT NULL
  GROUP BY source_db, person_id, service_date
  WINDOW child AS (PARTITION BY source_db, person_id ORDER BY service_date)),
numbered AS (
  SELECT *, (count_if(opens) OVER (PARTITION BY source_db, person_id ORDER BY service_date))::INT
            AS spell_no
  FROM child_days)
SELECT source_db, person_id, spell_no, min(service_date) AS first_day,
       max(service_date) AS last_day,
       count(*) AS service_days, sum(fte)::DECIMAL(18, 2) AS fte_sum
FROM numbered
GROUP BY ALL
