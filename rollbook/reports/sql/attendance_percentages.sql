-- Attendance and standing per student and subject.
WITH shares AS (
    SELECT sbrn, lower(trim(semester)) AS semester, lower(trim(subject_id)) AS subject_id, count(*) AS marks,
        count(*) FILTER (attended = 1) AS present, 100 * present / marks AS percentage
    FROM attendance_daily
    GROUP BY 1, 2, 3
)
SELECT *, 4 * present < 3 * marks AS is_short,
    rank() OVER (PARTITION BY semester, subject_id ORDER BY percentage DESC) AS standing
FROM shares
