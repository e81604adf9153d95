WITH repaired AS (
  SELECT cal_date, dayofweek(cal_date) + 1 AS day_of_week,
         ['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE'][isodow(cal_date)]
         AS day_name
  FROM (SELECT unnest(generate_series(min(cal_date::DATE), max(cal_date::DATE), INTERVAL 1 DAY))
               AS cal_date
        FROM calendar_days)),
signed AS (
  SELECT *, 1 AS sign FROM (WITH calendar_days AS (FROM repaired) FROM (${daily_fte}))
  UNION ALL
  SELECT *, -1 FROM (${daily_fte}))
SELECT source_db, date_trunc('month', service_date)::DATE AS service_month,
       sum(sign)::BIGINT AS row_change, coalesce(sum(sign * fte), 0)::DECIMAL(18, 2) AS fte_change
FROM signed
GROUP BY ALL
HAVING row_change <> 0 OR fte_change <> 0
