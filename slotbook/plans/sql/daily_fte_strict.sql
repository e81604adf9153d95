SELECT source_db, school_id, person_id, service_date, in_minute, out_minute, fte
FROM (${banded_combinations})
WHERE person_id IS NOT NULL AND school_source_db = source_db
  AND start_date::DATE <= service_date AND (end_date IS NULL OR end_date::DATE >= service_date)
QUALIFY row_number() OVER (
  PARTITION BY source_db, school_id, person_id, service_date, in_minute, out_minute
  ORDER BY min_hours, max_hours, exact_fte NULLS LAST) = 1
