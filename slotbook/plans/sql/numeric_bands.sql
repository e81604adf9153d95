-- The bands with NaN as null. Going through text rounds the value as it is written.
SELECT *, round(fte::VARCHAR::DECIMAL(38, 20), 2) AS rounded_fte
FROM (SELECT nullif(min_hours::VARCHAR, 'nan')::DOUBLE AS min_hours,
             nullif(max_hours::VARCHAR, 'nan')::DOUBLE AS max_hours,
             nullif(fte::VARCHAR, 'nan')::DOUBLE AS fte
      FROM fte_bands)
