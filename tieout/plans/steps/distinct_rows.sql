-- uses: book_positions
SELECT DISTINCT as_of_date, tax_id, client_id FROM book_positions
