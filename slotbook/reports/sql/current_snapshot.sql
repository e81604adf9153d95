SELECT * FROM fte_history WHERE extract_date = DATE '2024-02-01'
