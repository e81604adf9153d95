SELECT source_db, school_source_db, school_id, count(*) AS fact_rows,
       count(DISTINCT person_id) AS children, coalesce(sum(fte), 0)::DECIMAL(18, 2) AS fte_sum
FROM (${banded_combinations})
WHERE school_source_db IS DISTINCT FROM source_db
GROUP BY ALL
