-- Every lot with its holder, its instrument and the first scope rule that applies to it.
-- uses: typed_securities, clean_persons, live_instruments
SELECT lot.as_of_date, lot.client_id, lot.security_id, lot.maturity_date::DATE AS maturity_date,
       instrument_code, description, holder_name, tax_id, quantity, posted_at,
       CASE WHEN security.security_id IS NULL THEN 'unknown_security'
            WHEN person.client_id IS NULL THEN 'unknown_person'
            WHEN instrument_code IS NULL THEN 'blank_code'
            WHEN instrument_code IN ('760199', '210100', '100000') THEN 'excluded_code'
            WHEN lot.client_id IN (SELECT client_id FROM excluded_clients) THEN 'excluded_client'
            WHEN instrument_code IN (
                SELECT instrument_code FROM live_instruments WHERE instrument_type = 'CDCA'
            ) THEN 'excluded_type'
            ELSE 'in_scope' END AS outcome
FROM position_history AS lot
LEFT JOIN typed_securities AS security ON security.security_id = lot.security_id
LEFT JOIN clean_persons AS person ON person.client_id = lot.client_id
