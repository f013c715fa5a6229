-- The marks that fail the checks made on sheets.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), marks AS (
    SELECT a.*, s.department FROM attendance_daily a JOIN students s USING (sbrn) WHERE s.department IS NOT NULL
), days AS (
    SELECT x.*,
        CASE
            WHEN isodow(class_date) = 7 THEN 'sunday'
            WHEN isodow(class_date) = 6 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
            WHEN class_date < b.start_date OR class_date > b.end_date THEN 'outside_semester'
            WHEN class_date IN (SELECT h.date FROM holidays h) THEN 'holiday'
            ELSE 'working'
        END AS reason
    FROM marks x
    LEFT JOIN bounds b ON b.department = lower(x.department) AND b.semester = lower(x.semester)
)
SELECT sbrn, subject_id, semester, section, class_date, department,
    CASE WHEN d.reason = 'working' THEN 'no_period' ELSE d.reason END AS reason
FROM days d
WHERE d.reason <> 'working' OR NOT EXISTS (
    SELECT 1 FROM timetable_slots t
    WHERE lower(trim(t.department)) = lower(trim(d.department))
        AND lower(trim(t.semester)) = lower(trim(d.semester))
        AND lower(trim(t.subject_id)) = lower(trim(d.subject_id))
        AND lower(trim(t.day)) = lower(strftime(d.class_date, '%a'))
        AND (lower(d.section) = 'all' OR lower(trim(t.section)) = lower(trim(d.section)))
)
