-- uses: managed_break_list, book_positions, master_types, instrument_dimension
WITH book_names AS (
    SELECT DISTINCT as_of_date, client_id, holder_name AS book_name FROM book_positions
)
SELECT as_of_date, instrument_code, client_id, coalesce(holder_name, book_name) AS holder_name,
       instrument_type, short_name, custody_issue_date, custody_maturity_date, book_maturity_date,
       book_qty, custody_qty, diff
FROM managed_break_list
LEFT JOIN book_names USING (as_of_date, client_id)
LEFT JOIN master_types USING (instrument_code)
LEFT JOIN instrument_dimension USING (as_of_date, instrument_code)
WHERE instrument_type IS DISTINCT FROM 'CFF'
