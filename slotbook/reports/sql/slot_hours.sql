SELECT * FROM (${timed_slots})
