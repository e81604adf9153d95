SELECT row_position, schedule_key_id, out_minute
FROM (SELECT *, count(*) OVER () AS n,
             row_number() OVER (ORDER BY source_db, schedule_key_id, day_number, in_minute,
               out_minute)
             - 1 AS row_position
      FROM schedule_detail)
WHERE row_position IN (0, 1, n // 2, n - 1, n)
