SELECT security_id, instrument_code,
       nullif(trim(instrument_code, E' \t\r\n'), '') AS compared,
       nullif(trim(replace(instrument_code, '#', ''), E' \t\r\n'), '') AS unmarked
FROM securities
