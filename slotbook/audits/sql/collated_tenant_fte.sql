WITH exact AS (
  SELECT lower(rtrim(source_db, ' ')) AS tenant, count(*) AS n, sum(fte) AS fte
  FROM (${daily_fte})
  GROUP BY ALL),
collated AS (
  WITH schedules AS (
         SELECT * REPLACE (lower(rtrim(source_db, ' ')) AS source_db) FROM schedules),
       schedule_detail AS (
         SELECT * REPLACE (lower(rtrim(source_db, ' ')) AS source_db) FROM schedule_detail),
       type_codes AS (
         SELECT * REPLACE (lower(rtrim(source_db, ' ')) AS source_db) FROM type_codes),
       enrollment AS (
         SELECT * REPLACE (lower(rtrim(source_db, ' ')) AS source_db) FROM enrollment)
  SELECT source_db AS tenant, count(*) AS n, sum(fte) AS fte
  FROM (${daily_fte})
  GROUP BY ALL)
SELECT tenant, coalesce(e.n, 0) AS exact_rows, coalesce(e.fte, 0)::DECIMAL(18, 2) AS exact_fte,
       c.n AS collated_rows, coalesce(c.fte, 0)::DECIMAL(18, 2) AS collated_fte
FROM collated c
LEFT JOIN exact e USING (tenant)
