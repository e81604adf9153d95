SELECT source_db, count(*) AS fact_rows,
       count(*) FILTER (abs(rounded_fte) >= 10) AS overflowing_rows,
       length(source_db) > 40 AS name_too_long, name_too_long OR overflowing_rows > 0 AS blocks_load
FROM (${dated_combinations})
JOIN (${numeric_bands}) ON hours_worked BETWEEN min_hours AND max_hours
GROUP BY source_db
