WITH faults AS (
  SELECT file_name, count(*) FILTER (is_band) AS band_rows,
         min(line_no) FILTER (
           list_sort(header) <> list_sort(['MinDailyHour', 'MaxDailyHour', 'Correspondance ETP'])
         ) AS bad_header,
         min(line_no) FILTER (is_band AND len(cells) <> 3) AS bad_shape,
         min(line_no) FILTER (is_band AND NOT list_bool_and(
           [regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?') FOR cell IN cells])) AS not_numeric,
         min(line_no) FILTER (is_band AND abs(
           try_cast(cells[list_position(header, 'Correspondance ETP')] AS DOUBLE)) >= 9.995
         ) AS fte_overflow
  FROM (${band_file_cells})
  GROUP BY file_name)
SELECT file_name, band_rows,
       CASE WHEN bad_header IS NOT NULL THEN 'bad_header' WHEN band_rows = 0 THEN 'empty'
            WHEN bad_shape IS NOT NULL THEN 'bad_shape'
            WHEN not_numeric IS NOT NULL THEN 'not_numeric'
            WHEN fte_overflow IS NOT NULL THEN 'fte_overflow' ELSE 'ok' END AS status,
       coalesce(bad_header, bad_shape, not_numeric, fte_overflow) AS first_bad_line
FROM faults
