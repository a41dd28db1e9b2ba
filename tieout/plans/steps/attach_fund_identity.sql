-- uses: read_fund_positions, read_fund_registry
SELECT held.file_name, held.line_no, fund_short_name, tax_id, fund_name
FROM read_fund_positions AS held
LEFT JOIN (SELECT * FROM read_fund_registry WHERE kept) USING (as_of_date, fund_short_name)
