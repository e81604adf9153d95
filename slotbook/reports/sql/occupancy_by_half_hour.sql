WITH slots AS (${present_slots}),
open_days AS (
  SELECT source_db, school_id, day_number, count(DISTINCT service_date) AS open_days
  FROM slots
  GROUP BY ALL),
child_days AS (
  SELECT source_db, school_id, day_number, person_id, service_date,
         list_distinct(flatten(list(range(in_minute // 30 * 30, out_minute, 30)))) AS half_hours
  FROM slots
  GROUP BY ALL),
touched AS (
  SELECT source_db, school_id, day_number, start_minute, count(*) AS child_days
  FROM (SELECT source_db, school_id, day_number, unnest(half_hours)::INT AS start_minute
        FROM child_days)
  GROUP BY ALL)
SELECT *, child_days::DOUBLE / open_days AS avg_children
FROM touched
JOIN open_days USING (source_db, school_id, day_number)
