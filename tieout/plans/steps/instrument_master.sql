-- uses: typed_securities
SELECT security_id, instrument_code, instrument_type
FROM typed_securities
WHERE instrument_type IS NOT NULL
