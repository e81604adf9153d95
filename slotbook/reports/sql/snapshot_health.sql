WITH counted AS (
  SELECT extract_date, source_db, count(*) AS n
  FROM fte_history
  WHERE extract_date IS NOT NULL AND source_db IS NOT NULL
  GROUP BY ALL),
grid AS (
  SELECT unnest((SELECT list(DISTINCT extract_date) FROM counted)) AS extract_date, source_db
  FROM (SELECT DISTINCT source_db FROM counted))
SELECT extract_date, source_db, coalesce(n, 0) AS fact_rows,
       (median(fact_rows) OVER (PARTITION BY source_db))::DOUBLE AS median_rows,
       CASE WHEN fact_rows = 0 THEN 'missing' WHEN fact_rows < 0.75 * median_rows THEN 'short'
            WHEN fact_rows > 1.5 * median_rows THEN 'inflated' ELSE 'ok' END AS status
FROM grid
LEFT JOIN counted USING (extract_date, source_db)
