SELECT d.*, b.fte
FROM (${timed_slots}) d
JOIN (${numeric_bands}) b ON d.hours_worked BETWEEN b.min_hours AND b.max_hours
