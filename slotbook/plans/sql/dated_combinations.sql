SELECT x.*, c.cal_date, c.day_of_week, c.day_name, c.service_date
FROM (${slot_combinations}) x
JOIN (${labelled_days}) c
  ON c.day_number = x.day_number AND c.cal_date BETWEEN x.applies_from AND x.applies_to
