SELECT *
FROM (${timed_slots})
ORDER BY hours_worked, schedule_key_id, source_db, day_number, in_minute, out_minute
LIMIT 20
