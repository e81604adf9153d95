WITH runs AS (
  SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
  FROM (SELECT DISTINCT extract_date FROM fte_history WHERE extract_date IS NOT NULL)
  QUALIFY previous_date IS NOT NULL),
items AS (
  SELECT extract_date AS taken, source_db, school_id, person_id, service_date,
         count(*) AS n, coalesce(sum(fte), 0) AS fte
  FROM fte_history
  GROUP BY ALL),
earlier AS (SELECT * FROM runs JOIN items ON taken = previous_date),
later AS (SELECT * FROM runs JOIN items ON taken = extract_date)
SELECT coalesce(a.extract_date, b.extract_date) AS extract_date,
       coalesce(a.source_db, b.source_db) AS source_db,
       coalesce(a.school_id, b.school_id) AS school_id,
       coalesce(a.person_id, b.person_id) AS person_id,
       coalesce(a.service_date, b.service_date) AS service_date,
       coalesce(a.previous_date, b.previous_date) AS previous_date,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
       AS change_type,
       coalesce(a.n, 0) AS old_rows, coalesce(a.fte, 0)::DECIMAL(18, 2) AS old_fte,
       coalesce(b.n, 0) AS new_rows, coalesce(b.fte, 0)::DECIMAL(18, 2) AS new_fte
FROM earlier a
FULL JOIN later b
  ON a.extract_date = b.extract_date AND a.source_db IS NOT DISTINCT FROM b.source_db
 AND a.school_id IS NOT DISTINCT FROM b.school_id AND a.person_id IS NOT DISTINCT FROM b.person_id
 AND a.service_date IS NOT DISTINCT FROM b.service_date
WHERE a.n IS DISTINCT FROM b.n OR a.fte IS DISTINCT FROM b.fte
