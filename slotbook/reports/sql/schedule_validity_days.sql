SELECT * REPLACE (applies_from::DATE AS applies_from, applies_to::DATE AS applies_to)
FROM schedules
