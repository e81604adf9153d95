SELECT source_db, person_id, count(*) AS shared_days, max(schools) AS most_schools,
       min(service_date) AS first_day, max(service_date) AS last_day
FROM (SELECT source_db, person_id, service_date, count(DISTINCT school_id) AS schools
      FROM (${daily_fte})
      WHERE person_id IS NOT NULL
      GROUP BY ALL)
WHERE schools > 1
GROUP BY ALL
