SELECT s.school_id, s.code, s.school_name, s.source_db, c.child_school_id, c.person_id
FROM schools s
JOIN child_school c ON c.school_id = s.school_id
