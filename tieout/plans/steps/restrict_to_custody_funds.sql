-- uses: book_positions, fund_holdings
SELECT as_of_date, client_id, security_id, quantity, tax_id, instrument_code
FROM book_positions SEMI JOIN fund_holdings USING (as_of_date, tax_id)
