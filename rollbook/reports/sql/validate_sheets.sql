-- The status of every sheet.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), sheets AS (
    SELECT DISTINCT sheet_id, department, semester, section, subject,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') THEN try_cast(date AS DATE) END AS class_date
    FROM attendance_sheets
), days AS (
    SELECT x.*,
        CASE
            WHEN isodow(class_date) = 7 THEN 'sunday'
            WHEN isodow(class_date) = 6 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
            WHEN class_date < b.start_date OR class_date > b.end_date THEN 'outside_semester'
            WHEN class_date IN (SELECT h.date FROM holidays h) THEN 'holiday'
            ELSE 'working'
        END AS reason
    FROM sheets x
    LEFT JOIN bounds b ON b.department = lower(x.department) AND b.semester = lower(x.semester)
)
SELECT sheet_id, class_date,
    CASE
        WHEN class_date IS NULL THEN 'invalid_date'
        WHEN reason <> 'working' THEN 'holiday'
        WHEN EXISTS (
            SELECT 1 FROM timetable_slots t
            WHERE lower(trim(t.department)) = lower(trim(d.department))
                AND lower(trim(t.semester)) = lower(trim(d.semester))
                AND lower(trim(t.subject_id)) = lower(trim(d.subject))
                AND lower(trim(t.day)) = lower(strftime(d.class_date, '%a'))
                AND (lower(d.section) = 'all' OR lower(trim(t.section)) = lower(trim(d.section)))
        ) THEN 'saved'
        ELSE 'no_period'
    END AS status
FROM days d
