-- The book side per date, holder and instrument.
-- uses: book_positions
SELECT as_of_date, tax_id, instrument_code, sum(quantity)::DECIMAL(28, 8) AS book_qty
FROM book_positions
WHERE tax_id IS NOT NULL
GROUP BY ALL
