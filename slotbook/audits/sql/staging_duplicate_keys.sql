WITH keyed AS (
  SELECT 'schools' AS table_name, NULL::VARCHAR AS source_db, school_id AS key_id,
         count(*) AS row_count, count(DISTINCT t) AS distinct_rows
  FROM schools t GROUP BY school_id
  UNION ALL
  SELECT 'child_school', NULL, child_school_id, count(*), count(DISTINCT t)
  FROM child_school t GROUP BY child_school_id
  UNION ALL
  SELECT 'type_codes', source_db, type_id, count(*), count(DISTINCT t)
  FROM type_codes t WHERE source_db IS NOT NULL GROUP BY source_db, type_id
  UNION ALL
  SELECT 'enrollment', source_db, child_school_id, count(*), count(DISTINCT t)
  FROM enrollment t WHERE source_db IS NOT NULL GROUP BY source_db, child_school_id
  UNION ALL
  SELECT 'schedules', source_db, schedule_key_id, count(*), count(DISTINCT t)
  FROM schedules t WHERE source_db IS NOT NULL GROUP BY source_db, schedule_key_id)
SELECT * FROM keyed WHERE key_id IS NOT NULL AND row_count > 1
