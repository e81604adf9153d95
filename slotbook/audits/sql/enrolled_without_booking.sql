WITH days AS (
  SELECT unnest(generate_series(min(cal_date)::DATE, max(cal_date)::DATE, INTERVAL 1 DAY))
         AS midnight
  FROM calendar_days),
idle AS (
  SELECT source_db, child_school_id, midnight::DATE AS idle_day
  FROM enrollment
  JOIN days ON start_date::DATE <= midnight AND coalesce(end_date::DATE >= midnight, true)
  EXCEPT
  SELECT source_db, child_school_id, midnight::DATE
  FROM schedules JOIN days ON midnight BETWEEN applies_from AND applies_to),
numbered AS (
  SELECT *, idle_day - (row_number() OVER (
              PARTITION BY source_db, child_school_id ORDER BY idle_day))::INT AS stretch
  FROM idle
  WHERE source_db IS NOT NULL AND child_school_id IS NOT NULL)
SELECT source_db, child_school_id, min(idle_day) AS first_day, max(idle_day) AS last_day,
       count(*) AS gap_days
FROM numbered
GROUP BY source_db, child_school_id, stretch
