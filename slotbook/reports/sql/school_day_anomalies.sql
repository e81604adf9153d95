WITH weeks AS (
  SELECT *, list(fte_sum::DECIMAL(20, 4)) OVER (
              PARTITION BY source_db, school_id, isodow(service_date) ORDER BY service_date
              ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS earlier
  FROM (${every_school_day})),
usual AS (
  SELECT *, list_median(earlier)::DECIMAL(20, 4) AS usual_fte FROM weeks WHERE len(earlier) = 8)
SELECT source_db, school_id, service_date, fte_sum, usual_fte,
       list_median([abs(fte - usual_fte) FOR fte IN earlier])::DECIMAL(20, 4) AS spread
FROM usual
WHERE abs(fte_sum - usual_fte) > 3 * greatest(spread, 1)
