"""Reports on the daily facts, enrollments and stored snapshots."""
