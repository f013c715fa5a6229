-- The slots that no reset removes.
SELECT * FROM timetable_slots t
WHERE NOT EXISTS (
    SELECT 1 FROM api_requests r
    WHERE r.route = 'reset_timetable'
        AND lower(r.params.department) = lower(t.department) AND lower(r.params.semester) = lower(t.semester)
)
