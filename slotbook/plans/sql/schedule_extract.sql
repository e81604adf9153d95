SELECT * EXCLUDE (in_minute, out_minute, school_source_db)
FROM (${slot_combinations})
