-- The students on each requested roster.
SELECT r.request_id, row_number() OVER (PARTITION BY r.request_id ORDER BY s.sbrn)::INTEGER AS position,
    s.sbrn, s.name, s.department, s.semester, s.section
FROM api_requests r
JOIN students s ON lower(coalesce(s.department, '')) = lower(r.params.department)
    AND lower(coalesce(s.semester, '')) = lower(r.params.semester)
    AND lower(r.params.section) IN ('all', lower(coalesce(s.section, '')))
    AND coalesce(s.status_locked, 0) = 0 AND (s.academic_status IS NULL OR upper(s.academic_status) = 'ACTIVE')
WHERE r.route = 'class_roster'
