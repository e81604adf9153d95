WITH spans AS (
  SELECT source_db, child_school_id, schedule_key_id, applies_from, applies_from::DATE AS from_day,
         coalesce(applies_to::DATE, DATE '9999-12-31') AS to_day
  FROM schedules
  WHERE source_db IS NOT NULL AND child_school_id IS NOT NULL AND schedule_key_id IS NOT NULL
    AND from_day <= to_day),
segments AS (
  SELECT *, lead(first_day) OVER (PARTITION BY source_db, child_school_id ORDER BY first_day) - 1
            AS last_day
  FROM (SELECT source_db, child_school_id, from_day AS first_day FROM spans
        UNION SELECT source_db, child_school_id, to_day + 1 FROM spans)),
won AS (
  SELECT g.*, s.schedule_key_id
  FROM segments g
  JOIN spans s ON s.source_db = g.source_db AND s.child_school_id = g.child_school_id
              AND g.first_day BETWEEN s.from_day AND s.to_day
  QUALIFY row_number() OVER (PARTITION BY g.source_db, g.child_school_id, g.first_day
                             ORDER BY s.applies_from DESC, s.schedule_key_id DESC) = 1),
runs AS (
  SELECT *, last_day - (sum(last_day - first_day + 1) OVER (
              PARTITION BY source_db, child_school_id,
                schedule_key_id ORDER BY first_day))::INT AS run
  FROM won)
SELECT source_db, child_school_id, min(first_day) AS first_day,
       nullif(max(last_day), DATE '9999-12-31') AS last_day, schedule_key_id
FROM runs
GROUP BY source_db, child_school_id, schedule_key_id, run
