WITH closed AS (
  SELECT s.* REPLACE (
    coalesce((SELECT min(n.applies_from) - INTERVAL 1 MICROSECOND FROM schedules n
              WHERE n.source_db = s.source_db AND n.child_school_id = s.child_school_id
                AND n.applies_from > s.applies_from),
             TIMESTAMP '9999-12-31 23:59:59.999999') AS applies_to)
  FROM schedules s
  WHERE s.applies_to IS NULL)
SELECT schedule_key_id, service_date, day_number, source_db, person_id, school_id, fte, extract_date
FROM (WITH schedules AS (FROM closed) FROM (${banded_combinations}))
