WITH booked AS (
  SELECT DISTINCT source_db, child_school_id, service_date
  FROM schedules s
  JOIN schedule_detail d USING (source_db, schedule_key_id)
  JOIN (${labelled_days}) c
    ON c.day_number = d.day_number AND c.cal_date BETWEEN s.applies_from AND s.applies_to
  WHERE child_school_id IS NOT NULL),
judged AS (
  SELECT *, NOT EXISTS (
    FROM enrollment e
    WHERE e.source_db = b.source_db AND e.child_school_id = b.child_school_id
      AND e.start_date::DATE <= b.service_date
      AND coalesce(e.end_date::DATE, DATE '9999-12-31') >= b.service_date) AS uncovered
  FROM booked b)
SELECT source_db, child_school_id, count(*) AS booked_days,
       count(*) FILTER (uncovered) AS uncovered_days,
       min(service_date) FILTER (uncovered) AS first_uncovered,
       max(service_date) FILTER (uncovered) AS last_uncovered
FROM judged
GROUP BY ALL
HAVING uncovered_days > 0
