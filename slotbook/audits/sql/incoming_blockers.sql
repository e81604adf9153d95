WITH next_schedules AS (
  FROM schedules UNION ALL
  SELECT schedule_key_id, schedule_id, child_school_id, source_db, applies_from, applies_to
  FROM incoming_rows WHERE table_name = 'schedules'),
next_slots AS (
  FROM schedule_detail UNION ALL
  SELECT schedule_key_id, source_db, day_number, in_minute, out_minute
  FROM incoming_rows WHERE table_name = 'schedule_detail'),
next_types AS (
  FROM type_codes UNION ALL
  SELECT type_id, source_db FROM incoming_rows WHERE table_name = 'type_codes'),
next_enrollment AS (
  FROM enrollment UNION ALL
  SELECT child_school_id, source_db, start_date, end_date
  FROM incoming_rows WHERE table_name = 'enrollment')
FROM (
  WITH schedules AS (FROM next_schedules), schedule_detail AS (FROM next_slots),
       type_codes AS (FROM next_types), enrollment AS (FROM next_enrollment),
       fte_bands AS (FROM incoming_bands)
  FROM (${load_blockers}))
