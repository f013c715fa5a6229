-- Every class's calendar for the academic year.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), dated AS (
    SELECT department, semester,
        unnest(generate_series(DATE '2023-09-01', DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS class_date
    FROM (SELECT DISTINCT department, semester FROM timetable_slots)
), days AS (
    SELECT x.*,
        CASE
            WHEN isodow(class_date) = 7 THEN 'sunday'
            WHEN isodow(class_date) = 6 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
            WHEN class_date < b.start_date OR class_date > b.end_date THEN 'outside_semester'
            WHEN class_date IN (SELECT h.date FROM holidays h) THEN 'holiday'
            ELSE 'working'
        END AS reason
    FROM dated x
    LEFT JOIN bounds b ON b.department = lower(x.department) AND b.semester = lower(x.semester)
)
SELECT department, semester, class_date, reason = 'working' AS is_working, reason FROM days
