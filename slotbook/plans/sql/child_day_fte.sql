WITH slots AS (
  SELECT DISTINCT source_db, school_id, person_id, service_date, in_minute, out_minute
  FROM (${dated_combinations})
  WHERE person_id IS NOT NULL AND in_minute < out_minute),
edges AS (
  SELECT source_db, school_id, person_id, service_date, edge, sum(step) AS step
  FROM (SELECT *, in_minute::BIGINT AS edge, 1 AS step FROM slots
        UNION ALL SELECT *, out_minute, -1 FROM slots)
  GROUP BY ALL),
depths AS (
  SELECT *, sum(step) OVER child_day AS depth, lead(edge) OVER child_day - edge AS width
  FROM edges
  WINDOW child_day AS (PARTITION BY source_db, school_id, person_id, service_date ORDER BY edge)),
child_days AS (
  SELECT source_db, school_id, person_id, service_date,
         (sum(width) FILTER (depth > 0))::BIGINT AS booked_minutes,
         count(*) FILTER (depth = 0) AS blocks
  FROM depths
  GROUP BY ALL)
SELECT *,
       (SELECT rounded_fte FROM (${numeric_bands})
        WHERE booked_minutes::DOUBLE / 60 BETWEEN min_hours AND max_hours AND fte IS NOT NULL
        ORDER BY min_hours, max_hours, fte LIMIT 1)::DECIMAL(3, 2) AS fte
FROM child_days
