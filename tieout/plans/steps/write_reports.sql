-- uses: missing_in_book
SELECT * FROM missing_in_book
