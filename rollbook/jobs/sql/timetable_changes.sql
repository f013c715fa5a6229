-- The slots changed since the previous export.
SELECT * EXCLUDE (id, sync_pending) FROM timetable_slots WHERE last_updated > TIMESTAMP '2024-02-15 12:00:00'
