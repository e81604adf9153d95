WITH RECURSIVE visits AS (
  SELECT DISTINCT person_id, school_id FROM child_school WHERE school_id IS NOT NULL),
links AS (
  SELECT DISTINCT a.school_id AS here, b.school_id AS there
  FROM visits a JOIN visits b USING (person_id)),
reached (school_id, other) AS (
  SELECT DISTINCT school_id, school_id FROM visits
  UNION
  SELECT school_id, there FROM reached JOIN links ON here = other)
SELECT school_id, min(other) AS group_id, count(*) AS group_schools FROM reached GROUP BY ALL
