SELECT *, TIMESTAMP '2024-02-01 02:30:00' AS extract_ts FROM schedules
