SELECT school_id, source_db AS "Tenant", code AS "School code", school_name AS "School name"
FROM schools
