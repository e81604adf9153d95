SELECT * FROM (${daily_fte})
