SELECT schedule_key_id, source_db, day_number, applies_from::DATE AS first_day,
       applies_to::DATE AS last_day, hours_worked, fte
FROM schedules
JOIN (${banded_slots}) USING (source_db, schedule_key_id)
