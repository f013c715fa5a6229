-- The subjects taught on each requested working day.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), asked AS (
    SELECT request_id, params.department AS department, params.semester AS semester,
        CASE WHEN regexp_full_match(params.date, '\d{4}-\d\d?-\d\d?')
            THEN try_cast(params.date AS DATE) END AS class_date
    FROM api_requests
    WHERE route = 'subjects_by_date'
), days AS (
    SELECT x.*,
        CASE
            WHEN isodow(class_date) = 7 THEN 'sunday'
            WHEN isodow(class_date) = 6 AND day(class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
            WHEN class_date < b.start_date OR class_date > b.end_date THEN 'outside_semester'
            WHEN class_date IN (SELECT h.date FROM holidays h) THEN 'holiday'
            ELSE 'working'
        END AS reason
    FROM asked x
    LEFT JOIN bounds b ON b.department = lower(x.department) AND b.semester = lower(x.semester)
)
SELECT d.request_id, t.subject_id, coalesce(s.subject_name, t.subject_id) AS subject_name,
    coalesce(s.type, t.type) AS type, list_sort(list(DISTINCT t.section)) AS sections,
    min(t.period_no) AS first_period
FROM days d
JOIN timetable_slots t ON lower(trim(t.department)) = lower(trim(d.department))
    AND lower(trim(t.semester)) = lower(trim(d.semester)) AND lower(trim(t.day)) = lower(strftime(d.class_date, '%a'))
LEFT JOIN subjects s ON lower(trim(s.subject_id)) = lower(trim(t.subject_id))
    AND lower(trim(s.semester)) = lower(trim(t.semester)) AND lower(trim(s.department)) = lower(trim(t.department))
WHERE d.reason = 'working'
GROUP BY d.request_id, t.subject_id, s.subject_name, s.type, t.type
