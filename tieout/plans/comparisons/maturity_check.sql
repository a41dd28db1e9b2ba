-- uses: reconcile_funds, instrument_dimension
SELECT as_of_date, tax_id, instrument_code, custody_maturity_date, book_maturity_date,
       if(custody_maturity_date IS NOT DISTINCT FROM book_maturity_date, 'OK', 'X') AS verdict
FROM reconcile_funds LEFT JOIN instrument_dimension USING (as_of_date, instrument_code)
WHERE diff <> 0
