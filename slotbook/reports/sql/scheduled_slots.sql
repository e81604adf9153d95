SELECT * FROM schedule_detail JOIN schedules USING (schedule_key_id, source_db)
