WITH every_day AS (
  SELECT unnest(generate_series(min(cal_date::DATE), max(cal_date::DATE), INTERVAL 1 DAY))::DATE
         AS cal_day
  FROM calendar_days),
judged AS (
  SELECT cal_day, count(cal_date) AS calendar_rows,
         unnest([CASE WHEN count(cal_date) = 0 THEN 'missing' END,
                 CASE WHEN count(cal_date) > 1 THEN 'repeated' END,
                 CASE WHEN bool_or(cal_date <> cal_day) THEN 'time_of_day' END,
                 CASE WHEN bool_or(cal_date IS NOT NULL
                   AND day_number IS DISTINCT FROM isodow(cal_day))
                      THEN 'bad_label' END]) AS issue
  FROM every_day
  LEFT JOIN (${labelled_days}) ON service_date = cal_day
  GROUP BY cal_day)
SELECT cal_day, issue, calendar_rows,
       (SELECT count(*) FROM schedules
        WHERE cal_day::TIMESTAMP BETWEEN applies_from AND applies_to) AS schedules_in_force
FROM judged
WHERE issue IS NOT NULL
