SELECT *, avg(fte_sum) OVER (school ROWS 27 PRECEDING) AS avg_28_days,
       lag(fte_sum, 364) OVER school AS fte_year_before
FROM (${every_school_day})
WINDOW school AS (PARTITION BY source_db, school_id ORDER BY service_date)
