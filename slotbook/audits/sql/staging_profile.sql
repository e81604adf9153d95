WITH cells AS (
  SELECT 'schedules' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM schedules)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'schedule_detail' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM schedule_detail)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'type_codes' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM type_codes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'enrollment' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM enrollment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'child_school' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM child_school)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'schools' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM schools)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
column_names AS (
  SELECT 'schedules' AS table_name, column_name FROM (DESCRIBE schedules)
  UNION ALL
  SELECT 'schedule_detail' AS table_name, column_name FROM (DESCRIBE schedule_detail)
  UNION ALL
  SELECT 'type_codes' AS table_name, column_name FROM (DESCRIBE type_codes)
  UNION ALL
  SELECT 'enrollment' AS table_name, column_name FROM (DESCRIBE enrollment)
  UNION ALL
  SELECT 'child_school' AS table_name, column_name FROM (DESCRIBE child_school)
  UNION ALL
  SELECT 'schools' AS table_name, column_name FROM (DESCRIBE schools)),
counted AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM column_names
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
