SELECT file_name, line_no, string_split(line, ';') AS cells,
       string_split(arg_min(line, line_no) OVER file, ';') AS header,
       line_no > min(line_no) OVER file AND line <> '' AS is_band
FROM band_files
WINDOW file AS (PARTITION BY file_name)
