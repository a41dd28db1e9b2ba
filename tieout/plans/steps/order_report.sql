-- uses: missing_in_book
SELECT * FROM missing_in_book ORDER BY as_of_date, instrument_code
