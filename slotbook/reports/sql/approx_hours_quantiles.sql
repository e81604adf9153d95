WITH sorted AS (
  SELECT source_db, day_number, count(*) AS slot_rows, list(hours_worked ORDER BY hours_worked) AS h
  FROM (${timed_slots})
  WHERE hours_worked IS NOT NULL
  GROUP BY ALL)
SELECT source_db, day_number, slot_rows,
       h[(10 * slot_rows + 99) // 100] AS p10, h[(50 * slot_rows + 99) // 100] AS p50,
       h[(90 * slot_rows + 99) // 100] AS p90, h[(99 * slot_rows + 99) // 100] AS p99
FROM sorted
