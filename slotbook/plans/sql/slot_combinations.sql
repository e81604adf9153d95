-- Every combination of the six staging tables, with the columns that other definitions draw on.
SELECT s.schedule_key_id, cs.person_id, cs.school_id, s.source_db,
       (d.out_minute::BIGINT - d.in_minute)::DOUBLE / 60 AS hours_worked,
       s.applies_from, s.applies_to, d.day_number, e.start_date, e.end_date, s.schedule_id,
       TIMESTAMP '2024-02-01 02:30:00' AS extract_ts,
       d.in_minute, d.out_minute, sc.source_db AS school_source_db
FROM schedules s
JOIN schedule_detail d ON d.schedule_key_id = s.schedule_key_id AND d.source_db = s.source_db
JOIN type_codes t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
JOIN enrollment e ON e.child_school_id = s.child_school_id AND e.source_db = s.source_db
JOIN child_school cs ON cs.child_school_id = s.child_school_id
JOIN schools sc ON sc.school_id = cs.school_id
