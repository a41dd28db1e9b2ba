SELECT request_id, base64(encode(coalesce(body, ''))) AS message FROM fund_requests
