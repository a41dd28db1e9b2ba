-- uses: exclude_fund_clients, book_positions
SELECT * REPLACE ((SELECT any_value(holder_name) FROM book_positions
                   WHERE as_of_date = nameless.as_of_date
                     AND client_id = nameless.client_id) AS holder_name)
FROM exclude_fund_clients AS nameless
WHERE nameless.holder_name IS NULL
