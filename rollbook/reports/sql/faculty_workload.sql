-- Every teacher's scheduled teaching in February 2024.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), slots AS (
    SELECT *, unnest(generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS class_date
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
), taught AS (
    SELECT faculty_id, class_date, period_no, max(greatest(coalesce(period_len, 1), 1)) AS length
    FROM days d
    WHERE reason = 'working' AND lower(trim(d.day)) = lower(strftime(class_date, '%a'))
    GROUP BY ALL
), teachers AS (
    SELECT faculty_id FROM faculty UNION SELECT faculty_id FROM timetable_slots WHERE faculty_id <> ''
)
SELECT t.faculty_id,
    CASE WHEN f.faculty_id IS NULL THEN 'unknown' WHEN f.is_deleted = 1 THEN 'deleted' ELSE 'active' END AS state,
    count(DISTINCT class_date) AS teaching_days, count(class_date) AS lessons,
    coalesce(sum(length), 0)::BIGINT AS periods
FROM teachers t
LEFT JOIN faculty f ON f.faculty_id = t.faculty_id
LEFT JOIN taught ON taught.faculty_id = t.faculty_id
GROUP BY 1, 2
