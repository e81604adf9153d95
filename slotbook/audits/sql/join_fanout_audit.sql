WITH placements AS (
  SELECT source_db, child_school_id, count(*) AS schedule_rows
  FROM schedules
  WHERE source_db IS NOT NULL AND child_school_id IS NOT NULL
  GROUP BY ALL),
counted AS (
  SELECT *,
         (SELECT count(*) FROM type_codes t
          WHERE t.source_db = p.source_db AND t.type_id = p.child_school_id) AS type_rows,
         (SELECT count(*) FROM enrollment e
          WHERE e.source_db = p.source_db
            AND e.child_school_id = p.child_school_id) AS enrollment_rows,
         (SELECT count(*) FROM child_school c JOIN schools USING (school_id)
          WHERE c.child_school_id = p.child_school_id) AS roster_rows
  FROM placements p)
SELECT *, type_rows * enrollment_rows * roster_rows AS factor FROM counted WHERE factor <> 1
