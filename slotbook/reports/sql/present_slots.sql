SELECT DISTINCT source_db, school_id, person_id, service_date, day_number, in_minute, out_minute
FROM (${dated_combinations})
WHERE person_id IS NOT NULL AND 0 <= in_minute AND in_minute < out_minute AND out_minute <= 1440
