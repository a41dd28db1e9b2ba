-- uses: read_fund_positions, read_fund_registry
SELECT held.file_name, held.line_no, as_of_date, fund_short_name, tax_id, fund_name,
       instrument_type, instrument_code, quantity
FROM read_fund_positions AS held
LEFT JOIN (SELECT * FROM read_fund_registry WHERE kept) USING (as_of_date, fund_short_name)
WHERE instrument_type IS DISTINCT FROM 'CFF'
