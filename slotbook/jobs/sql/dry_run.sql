SELECT 1 AS step_no, 'extract' AS stage, count(*) AS row_count, 'ok' AS status
       FROM (${schedule_extract})
UNION ALL SELECT 2, 'calendar', count(*), 'ok' FROM calendar_days
UNION ALL SELECT 3, 'expand', count(*), 'ok' FROM (${slot_occurrences})
UNION ALL SELECT 4, 'bands', count(*), 'ok' FROM fte_bands
UNION ALL SELECT 5, 'band_join', count(*), 'ok' FROM (${daily_fte})
