WITH totals AS (${school_daily_fte}),
spine AS (
  SELECT source_db, school_id,
         unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE
         AS service_date
  FROM totals
  GROUP BY source_db, school_id)
SELECT source_db, school_id, service_date, coalesce(fte_sum, 0)::DECIMAL(18, 2) AS fte_sum
FROM spine
LEFT JOIN totals USING (source_db, school_id, service_date)
