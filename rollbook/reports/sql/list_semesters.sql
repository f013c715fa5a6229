-- The semesters of each requested department in text order.
WITH found AS (
    SELECT DISTINCT r.request_id, s.semester
    FROM api_requests r
    JOIN students s ON lower(s.department) = lower(r.params.department)
    WHERE r.route = 'list_semesters'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY semester NULLS LAST)::INTEGER AS position,
    semester
FROM found
