-- uses: clean_persons
SELECT client_id,
       nullif(trim(client_name, E' \t\r\n'), '') AS client_name,
       tax_id,
       coalesce(status = 1 AND processing_group IN (7, 8, 14, 15, 23), false) AS is_fund,
       coalesce(status = 1 AND tax_id IS NOT NULL, false) AS is_active
FROM book_clients JOIN clean_persons USING (client_id)
