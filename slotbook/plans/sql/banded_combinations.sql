SELECT x.*, b.min_hours, b.max_hours, b.fte AS exact_fte, b.rounded_fte::DECIMAL(3, 2) AS fte,
       x.extract_ts::DATE AS extract_date
FROM (${dated_combinations}) x
JOIN (${numeric_bands}) b ON x.hours_worked BETWEEN b.min_hours AND b.max_hours
