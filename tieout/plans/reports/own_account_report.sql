-- uses: read_omnibus_positions
SELECT as_of_date, account, instrument_type, instrument_code, issue_date, maturity_date, quantity
FROM read_omnibus_positions
WHERE account = participant || '003' AND instrument_type IS DISTINCT FROM 'CFF'
