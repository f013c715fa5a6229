-- Whether each requested lesson has marks.
WITH asked AS (
    SELECT request_id, params.semester AS semester, params.section AS section, params.subject AS subject,
        CASE WHEN regexp_full_match(params.date, '\d{4}-\d\d?-\d\d?')
            THEN try_cast(params.date AS DATE) END AS class_date
    FROM api_requests
    WHERE route = 'attendance_exists'
)
SELECT request_id,
    CASE WHEN q.semester || q.section || q.subject IS NOT NULL AND q.class_date IS NOT NULL THEN EXISTS (
        SELECT 1 FROM attendance_daily a
        WHERE a.class_date = q.class_date AND lower(a.semester) = lower(q.semester)
            AND lower(a.section) = lower(q.section) AND lower(a.subject) = lower(q.subject)
    ) END AS marks_exist
FROM asked q
