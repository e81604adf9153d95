SELECT h.*, day_name
FROM fte_history h
JOIN (SELECT DISTINCT service_date, day_number, day_name FROM (${labelled_days}))
USING (service_date, day_number)
