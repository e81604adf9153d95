SELECT in_minute, out_minute, count(*) AS slot_rows
FROM schedule_detail
WHERE in_minute IS NOT NULL AND out_minute IS NOT NULL
GROUP BY in_minute, out_minute
QUALIFY slot_rows >= 0.0015::DOUBLE * sum(slot_rows) OVER ()
