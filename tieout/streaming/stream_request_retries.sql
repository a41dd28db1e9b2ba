WITH gaps AS (
    SELECT request_id, received_at, coalesce(body, '') AS content,
           received_at - INTERVAL 300 SECOND <= lag(received_at) OVER (
               PARTITION BY content ORDER BY received_at, request_id) AS follows
    FROM fund_requests
), bursts AS (
    SELECT *, count(if(follows, NULL, 1)) OVER (
               PARTITION BY content ORDER BY received_at, request_id) AS burst
    FROM gaps
)
SELECT first(request_id ORDER BY received_at, request_id) AS first_request_id,
       min(received_at) AS first_at,
       max(received_at) AS last_at,
       count(*) AS requests,
       strlen(content) AS body_bytes
FROM bursts
GROUP BY content, burst
HAVING count(*) > 1
