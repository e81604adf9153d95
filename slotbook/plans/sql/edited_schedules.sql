WITH last_edits AS (
  SELECT *
  FROM schedule_changes
  WHERE source_db IS NOT NULL AND schedule_key_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_db, schedule_key_id
                             ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT s.* FROM schedules s ANTI JOIN last_edits USING (source_db, schedule_key_id)
UNION ALL
SELECT schedule_key_id, schedule_id, child_school_id, source_db, applies_from, applies_to
FROM last_edits
WHERE op <> 'D'
