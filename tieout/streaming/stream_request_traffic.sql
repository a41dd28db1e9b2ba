-- uses: forward_requests
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
       count(*) AS requests,
       count(*) FILTER (body IS NULL OR body = '') AS empty_requests,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       max(length(message)) AS max_message_bytes
FROM fund_requests JOIN forward_requests USING (request_id)
GROUP BY ALL
