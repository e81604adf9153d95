SELECT s.*, c.*
FROM schedules s
JOIN calendar_days c ON c.cal_date BETWEEN s.applies_from AND s.applies_to
