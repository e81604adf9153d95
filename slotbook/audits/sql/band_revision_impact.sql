WITH usable AS (SELECT file_name FROM (${band_file_validation}) WHERE status = 'ok'),
proposed AS (
  SELECT file_name,
         try_cast(cells[list_position(header, 'MinDailyHour')] AS DOUBLE) AS min_hours,
         try_cast(cells[list_position(header, 'MaxDailyHour')] AS DOUBLE) AS max_hours,
         try_cast(cells[list_position(header, 'Correspondance ETP')] AS DECIMAL(3, 2)) AS fte
  FROM (${band_file_cells}) SEMI JOIN usable USING (file_name)
  WHERE is_band),
occurrences AS (SELECT source_db, hours_worked FROM (${dated_combinations})),
today AS (SELECT source_db, count(*) AS n, sum(fte) AS fte FROM (${daily_fte}) GROUP BY ALL),
revised AS (
  SELECT file_name, source_db, count(*) AS n, sum(fte) AS fte
  FROM occurrences JOIN proposed ON hours_worked BETWEEN min_hours AND max_hours
  GROUP BY ALL),
grid AS (
  SELECT file_name, unnest((SELECT list(DISTINCT source_db) FROM occurrences)) AS source_db
  FROM usable)
SELECT file_name, source_db,
       coalesce(t.n, 0) AS current_rows, coalesce(t.fte, 0)::DECIMAL(18, 2) AS current_fte,
       coalesce(r.n, 0) AS revised_rows, coalesce(r.fte, 0)::DECIMAL(18, 2) AS revised_fte,
       (revised_fte - current_fte)::DECIMAL(18, 2) AS fte_change
FROM grid
LEFT JOIN today t USING (source_db)
LEFT JOIN revised r USING (file_name, source_db)
