-- Every stored or requested student number with what a delete does to it.
WITH asked AS (
    SELECT params.sbrn AS sbrn, min(request_id) AS request_id, count(*) AS requests
    FROM api_requests
    WHERE route = 'delete_student' AND params.sbrn IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(s.sbrn, a.sbrn) AS sbrn,
    CASE WHEN a.sbrn IS NULL THEN 'kept' WHEN s.sbrn IS NULL THEN 'not_found' ELSE 'deleted' END AS outcome,
    a.request_id, coalesce(a.requests, 0) AS requests
FROM students s
FULL JOIN asked a ON a.sbrn = s.sbrn
