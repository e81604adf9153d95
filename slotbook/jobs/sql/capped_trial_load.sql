SELECT *
FROM (${daily_fte})
ORDER BY service_date, source_db, school_id, person_id NULLS LAST, day_number, fte NULLS LAST
LIMIT 500
