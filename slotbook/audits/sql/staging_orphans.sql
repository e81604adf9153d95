WITH orphans AS (
  SELECT 'slot_schedule' AS link, source_db, schedule_key_id AS missing_id
  FROM schedule_detail ANTI JOIN schedules USING (source_db, schedule_key_id)
  UNION ALL
  SELECT 'schedule_slot', source_db, schedule_key_id
  FROM schedules ANTI JOIN schedule_detail USING (source_db, schedule_key_id)
  UNION ALL
  SELECT 'schedule_type', s.source_db, child_school_id
  FROM schedules s ANTI JOIN type_codes t ON t.source_db = s.source_db AND type_id = child_school_id
  UNION ALL
  SELECT 'schedule_enrollment', source_db, child_school_id
  FROM schedules ANTI JOIN enrollment USING (source_db, child_school_id)
  UNION ALL
  SELECT 'schedule_placement', source_db, child_school_id
  FROM schedules ANTI JOIN child_school USING (child_school_id)
  UNION ALL
  SELECT 'placement_school', NULL, school_id
  FROM child_school ANTI JOIN schools USING (school_id))
SELECT link, source_db, missing_id, count(*) AS row_count FROM orphans GROUP BY ALL
