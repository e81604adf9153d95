SELECT day_number::DOUBLE AS day_number, in_minute::DOUBLE AS in_minute,
       out_minute::DOUBLE AS out_minute
FROM schedule_detail
