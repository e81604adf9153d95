WITH lengths AS (
  SELECT out_minute::BIGINT - in_minute AS slot_minutes, count(*) AS slot_rows
  FROM schedule_detail
  GROUP BY ALL),
counted AS (
  SELECT *, (SELECT count(*) FROM (${numeric_bands})
             WHERE slot_minutes::DOUBLE / 60 BETWEEN min_hours AND max_hours) AS band_count
  FROM lengths)
SELECT *, CASE WHEN slot_minutes IS NULL THEN 'unknown' WHEN band_count = 0 THEN 'gap'
               WHEN band_count = 1 THEN 'ok' ELSE 'overlap' END AS status
FROM counted
