SELECT * EXCLUDE (in_minute, out_minute, school_source_db, service_date)
FROM (${dated_combinations})
