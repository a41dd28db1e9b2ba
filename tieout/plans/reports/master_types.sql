-- The type of each code's lowest live security.
-- uses: live_instruments
SELECT instrument_code, arg_min(instrument_type, security_id) AS instrument_type
FROM live_instruments
GROUP BY ALL
