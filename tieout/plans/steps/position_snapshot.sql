-- uses: judged_lots
SELECT as_of_date, client_id, security_id, quantity, instrument_code
FROM judged_lots
WHERE as_of_date = DATE '2023-03-24' AND instrument_code NOT IN ('760199', '210100', '100000')
