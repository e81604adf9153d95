SELECT hours_worked
FROM (${timed_slots})
WHERE hours_worked IS NOT NULL
QUALIFY row_number() OVER (ORDER BY hours_worked) - 1 = count(*) OVER () // 2
