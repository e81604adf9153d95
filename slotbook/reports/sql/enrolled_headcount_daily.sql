SELECT source_db, cal_day, count(DISTINCT child_school_id) AS enrolled
FROM enrollment
JOIN (SELECT DISTINCT cal_date::DATE AS cal_day FROM calendar_days)
  ON cal_day BETWEEN start_date::DATE AND coalesce(end_date::DATE, DATE '9999-12-31')
WHERE source_db IS NOT NULL AND child_school_id IS NOT NULL
GROUP BY ALL
