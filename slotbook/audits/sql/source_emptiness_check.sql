SELECT 'schedules' AS input_name, count(*) = 0 AS is_empty FROM schedules
UNION ALL SELECT 'schedule_detail', count(*) = 0 FROM schedule_detail
UNION ALL SELECT 'type_codes', count(*) = 0 FROM type_codes
UNION ALL SELECT 'enrollment', count(*) = 0 FROM enrollment
UNION ALL SELECT 'child_school', count(*) = 0 FROM child_school
UNION ALL SELECT 'schools', count(*) = 0 FROM schools
UNION ALL SELECT 'calendar_days', count(*) = 0 FROM calendar_days
UNION ALL SELECT 'fte_bands', count(*) = 0 FROM fte_bands
UNION ALL SELECT 'fte_history', count(*) = 0 FROM fte_history
UNION ALL SELECT 'snapshot_2024-02-01', count(*) = 0 FROM fte_history
  WHERE extract_date = '2024-02-01'
UNION ALL SELECT 'snapshot_2024-02-02', count(*) = 0 FROM fte_history
  WHERE extract_date = '2024-02-02'
