-- uses: judged_lots, live_instruments
SELECT as_of_date, client_id, security_id, quantity, instrument_code
FROM judged_lots AS lot
WHERE outcome <> 'unknown_security'
  AND NOT EXISTS (SELECT 1 FROM live_instruments
                  WHERE instrument_type = 'CDCA' AND instrument_code = lot.instrument_code)
