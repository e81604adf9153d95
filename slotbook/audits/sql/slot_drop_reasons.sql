WITH typed AS (
  SELECT s.* FROM schedules s
  SEMI JOIN type_codes t ON t.source_db = s.source_db AND t.type_id = s.child_school_id),
enrolled AS (SELECT * FROM typed SEMI JOIN enrollment USING (source_db, child_school_id)),
placed AS (SELECT * FROM enrolled JOIN child_school USING (child_school_id)),
schooled AS (SELECT * FROM placed SEMI JOIN schools USING (school_id)),
dated AS (
  SELECT s.*, c.day_number FROM schooled s
  JOIN (${labelled_days}) c ON c.cal_date BETWEEN s.applies_from AND s.applies_to),
judged AS (
  SELECT d.* EXCLUDE (hours_worked), CASE
    WHEN NOT EXISTS (FROM schedules s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id) THEN 'no_schedule'
    WHEN NOT EXISTS (FROM typed s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id) THEN 'no_type'
    WHEN NOT EXISTS (FROM enrolled s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id) THEN 'no_enrollment'
    WHEN NOT EXISTS (FROM placed s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id) THEN 'no_placement'
    WHEN NOT EXISTS (FROM schooled s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id) THEN 'no_school'
    WHEN NOT EXISTS (FROM dated s WHERE s.source_db = d.source_db
                     AND s.schedule_key_id = d.schedule_key_id
                     AND s.day_number = d.day_number) THEN 'no_date'
    WHEN NOT EXISTS (FROM (${numeric_bands})
                     WHERE d.hours_worked BETWEEN min_hours AND max_hours) THEN 'no_band'
    END AS reason
  FROM (${timed_slots}) d)
SELECT * FROM judged WHERE reason IS NOT NULL
