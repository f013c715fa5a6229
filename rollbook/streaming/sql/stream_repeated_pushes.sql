-- The payloads that a client sent more than once.
SELECT min(request_id) AS first_request_id, max(request_id) AS last_request_id, client_id, route, table_name,
    count(*) AS copies, strlen(body) * (count(*) - 1) AS wasted_bytes
FROM api_requests
WHERE route LIKE 'push%' AND body IS NOT NULL
GROUP BY client_id, route, table_name, body
HAVING count(*) > 1
