WITH edited AS (${edited_schedules})
SELECT * FROM (WITH schedules AS (FROM edited) FROM (${daily_fte}))
