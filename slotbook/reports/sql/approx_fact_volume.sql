SELECT source_db, coalesce(n, 0) AS estimated_rows
FROM (SELECT DISTINCT source_db FROM schedules WHERE source_db IS NOT NULL)
LEFT JOIN (SELECT source_db, count(*) AS n FROM (${daily_fte}) GROUP BY ALL) USING (source_db)
