-- Each day's tax ids with their clients and custody names, active or not.
-- uses: book_positions, client_directory, custody_names
WITH dates AS (
    SELECT as_of_date FROM book_positions UNION SELECT as_of_date FROM custody_names
), clients AS (
    SELECT as_of_date, tax_id, client_id FROM book_positions
    UNION
    SELECT unnest((SELECT list(as_of_date) FROM dates)), tax_id, client_id
    FROM client_directory
    WHERE is_fund
)
SELECT as_of_date, tax_id, client_id, holder_name
FROM clients FULL JOIN custody_names USING (as_of_date, tax_id)
WHERE tax_id IS NOT NULL
