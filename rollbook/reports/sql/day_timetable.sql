-- The slots of each requested class and weekday.
SELECT r.request_id, t.section, t.period_no, t.subject_id, t.faculty_id, t.room
FROM api_requests r
JOIN timetable_slots t ON lower(t.department) = lower(r.params.department)
    AND lower(t.semester) = lower(r.params.semester) AND lower(t.day) = lower(r.params.day)
WHERE r.route = 'day_timetable'
