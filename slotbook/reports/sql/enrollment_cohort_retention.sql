WITH stays AS (
  SELECT source_db, child_school_id, date_trunc('month', start_date) AS first_month,
         date_trunc('month', end_date) AS last_month,
         (min(first_month) OVER (PARTITION BY source_db, child_school_id))::DATE AS cohort_month
  FROM enrollment
  WHERE source_db IS NOT NULL AND child_school_id IS NOT NULL AND start_date IS NOT NULL
    AND (end_date IS NULL OR end_date >= start_date)),
months AS (
  SELECT *, cohort_month + to_months(months_after) AS later_month
  FROM (SELECT *, unnest(range(13))::INT AS months_after FROM stays))
SELECT source_db, cohort_month, months_after, count(DISTINCT child_school_id) AS cohort_size,
       count(DISTINCT child_school_id) FILTER (
         first_month <= later_month
           AND (last_month IS NULL OR later_month <= last_month)) AS retained,
       retained::DOUBLE / cohort_size AS retention
FROM months
GROUP BY source_db, cohort_month, months_after
