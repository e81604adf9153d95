-- A child comes when its number of open slots leaves 0, and goes when that returns to 0.
WITH slots AS (${present_slots}),
edges AS (
  SELECT source_db, school_id, service_date, person_id, edge, sum(step) AS step
  FROM (SELECT *, in_minute AS edge, 1 AS step FROM slots
        UNION ALL SELECT *, out_minute, -1 FROM slots)
  GROUP BY ALL),
opened AS (
  SELECT *, sum(step) OVER (PARTITION BY source_db, school_id, service_date, person_id
                            ORDER BY edge) AS open_slots
  FROM edges),
present AS (
  SELECT *, sum(sign(open_slots) - sign(open_slots - step)) OVER (
              PARTITION BY source_db, school_id, service_date ORDER BY edge) AS children
  FROM opened)
SELECT source_db, school_id, service_date, children::BIGINT AS peak_children, edge AS peak_minute
FROM present
QUALIFY row_number() OVER (PARTITION BY source_db, school_id, service_date
                           ORDER BY children DESC, edge) = 1
