-- uses: read_fund_registry
SELECT DISTINCT ON (as_of_date, tax_id) * EXCLUDE (kept)
FROM read_fund_registry
WHERE tax_id IS NOT NULL
ORDER BY file_name, line_no
