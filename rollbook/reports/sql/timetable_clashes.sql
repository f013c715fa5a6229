-- The periods at which a teacher or room has several lessons.
WITH bounds AS (
    SELECT lower(department) AS department, lower(semester) AS semester, start_date, end_date
    FROM semester_dates d
    QUALIFY row_number() OVER (
        PARTITION BY lower(d.department), lower(d.semester) ORDER BY d.department, d.semester) = 1
), slots AS (
    SELECT t.*, greatest(coalesce(period_len, 1), 1)::BIGINT AS periods,
        [lower(trim(t.department)), lower(trim(t.semester)), lower(trim(t.subject_id))] AS lesson
    FROM timetable_slots t
    LEFT JOIN bounds b ON b.department = lower(t.department) AND b.semester = lower(t.semester)
    WHERE coalesce(b.start_date <= DATE '2024-03-04', true) AND coalesce(b.end_date >= DATE '2024-03-04', true)
), bookings AS (
    SELECT 'faculty' AS kind, lower(trim(faculty_id)) AS resource, lower(trim(day)) AS weekday, * FROM slots
    UNION ALL
    SELECT 'room', lower(trim(room)), lower(trim(day)), * FROM slots
), starts AS (
    SELECT DISTINCT kind, resource, weekday, period_no FROM bookings WHERE resource <> ''
)
SELECT kind, resource, weekday AS day, s.period_no, count(DISTINCT lesson) AS lessons, list(id ORDER BY id) AS slot_ids
FROM starts s
JOIN bookings b USING (kind, resource, weekday)
WHERE s.period_no >= b.period_no AND s.period_no < b.period_no + b.periods
GROUP BY 1, 2, 3, 4
HAVING lessons >= 2
