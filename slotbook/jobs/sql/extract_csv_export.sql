SELECT * REPLACE (nullif(source_db, '') AS source_db,
                  date_trunc('second', applies_from) AS applies_from,
                  date_trunc('second', applies_to) AS applies_to,
                  date_trunc('second', start_date) AS start_date,
                  date_trunc('second', end_date) AS end_date)
FROM (${schedule_extract})
