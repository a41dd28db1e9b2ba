-- Each holder break, with its position on the previous business date and the neighbouring dates.
-- uses: reconcile_holders, previous_positions, business_dates
SELECT *
FROM reconcile_holders
LEFT JOIN previous_positions USING (as_of_date, tax_id, instrument_code)
JOIN business_dates USING (as_of_date)
WHERE diff <> 0
