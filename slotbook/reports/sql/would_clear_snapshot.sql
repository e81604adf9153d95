SELECT count(*) = 0 AS is_empty FROM (${daily_fte})
