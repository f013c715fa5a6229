-- The marks of each requested department, semester, subject and month.
SELECT r.request_id, a.sbrn, a.subject, a.semester, a.section, a.class_date, a.attended
FROM attendance_daily a
JOIN students s ON s.sbrn = a.sbrn
JOIN api_requests r ON lower(s.department) = lower(r.params.department)
    AND lower(a.semester) = lower(r.params.semester) AND lower(a.subject) = lower(r.params.subject)
    AND month(a.class_date) = r.params.month AND year(a.class_date) = r.params.year
WHERE r.route = 'monthly_attendance'
