SELECT source_db, school_id, service_date, count(*) AS fact_rows,
       count(DISTINCT person_id) AS children, coalesce(sum(fte), 0)::DECIMAL(18, 2) AS fte_sum
FROM (${daily_fte})
GROUP BY ALL
