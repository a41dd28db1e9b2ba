-- uses: book_positions
SELECT as_of_date, client_id, security_id, quantity, unit_price,
       round(unit_price * quantity, 6)::DECIMAL(38, 6) AS notional
FROM book_positions JOIN securities USING (security_id)
