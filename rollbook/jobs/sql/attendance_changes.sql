-- The marks changed since the previous export.
SELECT * FROM attendance_daily WHERE last_updated > TIMESTAMP '2024-02-15 12:00:00'
