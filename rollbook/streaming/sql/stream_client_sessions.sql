-- Each client's requests, split at pauses of more than 30 minutes.
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY client_id ORDER BY received_at) + INTERVAL 30 MINUTE
        AS opens
    FROM api_requests
    WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY received_at) AS number FROM paused
)
SELECT client_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS requests,
    count(*) FILTER (route LIKE 'push%') AS pushes, count(*) FILTER (route IN ('pull', 'pull_all')) AS pulls,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM numbered
GROUP BY client_id, number
