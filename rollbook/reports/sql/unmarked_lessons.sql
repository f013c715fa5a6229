-- The scheduled lessons without marks.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), slots AS (
    SELECT lower(trim(department)) AS department, lower(trim(semester)) AS semester, lower(trim(section)) AS section,
        lower(trim(subject_id)) AS subject_id, lower(trim(day)) AS day, period_no, faculty_id,
        unnest(generate_series(DATE '2023-09-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS class_date
    FROM timetable_slots
    WHERE subject_id IS NOT NULL
), days AS (
    SELECT x.*,
        CASE
            WHEN isodow(class_date) = 7 THEN 'sunday'
            WHEN isodow(class_date) = 6 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
            WHEN class_date < b.start_date OR class_date > b.end_date THEN 'outside_semester'
            WHEN class_date IN (SELECT h.date FROM holidays h) THEN 'holiday'
            ELSE 'working'
        END AS reason
    FROM slots x
    LEFT JOIN bounds b ON b.department = lower(x.department) AND b.semester = lower(x.semester)
)
SELECT department, semester, section, subject_id, class_date, min(period_no) AS first_period,
    coalesce(list_sort(list(DISTINCT faculty_id) FILTER (faculty_id <> '')), []) AS faculty_ids
FROM days d
WHERE reason = 'working' AND d.day = lower(strftime(class_date, '%a')) AND NOT EXISTS (
    SELECT 1 FROM attendance_daily a JOIN students s USING (sbrn)
    WHERE a.class_date = d.class_date AND lower(trim(a.semester)) = d.semester
        AND lower(trim(a.subject_id)) = d.subject_id AND lower(trim(a.section)) IN (d.section, 'all')
        AND lower(trim(s.department)) = d.department
)
GROUP BY ALL
