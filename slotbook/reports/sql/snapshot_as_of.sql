SELECT *
FROM fte_history h
WHERE extract_date = (SELECT max(r.extract_date)
                      FROM (SELECT DISTINCT source_db, extract_date FROM fte_history) r
                      WHERE r.source_db = h.source_db AND r.extract_date <= h.service_date)
