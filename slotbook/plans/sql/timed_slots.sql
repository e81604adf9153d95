SELECT *, (out_minute::BIGINT - in_minute)::DOUBLE / 60 AS hours_worked
FROM schedule_detail
