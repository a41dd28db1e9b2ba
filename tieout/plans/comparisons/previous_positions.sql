-- The holder comparison, moved forward by one business date.
-- uses: reconcile_holders, business_dates
SELECT next_date AS as_of_date, tax_id, instrument_code,
       custody_qty AS custody_before, book_qty AS book_before, diff AS diff_before
FROM reconcile_holders JOIN business_dates USING (as_of_date)
WHERE next_date IS NOT NULL
