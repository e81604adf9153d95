WITH expected AS (${daily_fte}),
stored AS (${current_snapshot})
SELECT (SELECT count(*) FROM expected) AS expected_rows,
       (SELECT count(*) FROM stored) AS loaded_rows,
       (SELECT count(*) FROM (FROM expected EXCEPT ALL FROM stored)) AS missing_rows,
       (SELECT count(*) FROM (FROM stored EXCEPT ALL FROM expected)) AS extra_rows
