WITH stays AS (
  SELECT source_db, person_id, child_school_id, school_id, min(start_date) AS begins
  FROM enrollment
  JOIN child_school USING (child_school_id)
  WHERE source_db IS NOT NULL AND start_date IS NOT NULL AND person_id IS NOT NULL
    AND school_id IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT source_db, person_id, school_id AS from_school_id,
         lead(school_id) OVER (PARTITION BY source_db, person_id
                               ORDER BY begins, child_school_id, school_id) AS to_school_id
  FROM stays)
SELECT source_db, from_school_id, to_school_id, count(*) AS moves,
       count(DISTINCT person_id) AS children
FROM steps
WHERE from_school_id <> to_school_id
GROUP BY ALL
