WITH held AS (
  SELECT *, dense_rank() OVER (ORDER BY extract_date) AS snapshot
  FROM (SELECT *, count(*) AS copies FROM fte_history WHERE extract_date IS NOT NULL GROUP BY ALL)),
runs AS (
  SELECT *, snapshot - row_number() OVER (
              PARTITION BY service_date, day_number, source_db, person_id, school_id, fte, copies
              ORDER BY snapshot) AS run
  FROM held)
SELECT service_date, day_number, source_db, person_id, school_id, fte,
       min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date, copies
FROM runs
GROUP BY service_date, day_number, source_db, person_id, school_id, fte, copies, run
