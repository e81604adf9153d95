WITH periods AS (
  SELECT source_db, child_school_id, schedule_key_id,
         min(applies_from) AS begins, max(applies_to) AS ends
  FROM schedules
  WHERE applies_from <= applies_to
  GROUP BY ALL)
SELECT source_db, child_school_id,
       a.schedule_key_id AS first_key_id, b.schedule_key_id AS second_key_id,
       greatest(a.begins, b.begins) AS overlap_from, least(a.ends, b.ends) AS overlap_to
FROM periods a
JOIN periods b USING (source_db, child_school_id)
WHERE a.schedule_key_id < b.schedule_key_id AND overlap_from <= overlap_to
