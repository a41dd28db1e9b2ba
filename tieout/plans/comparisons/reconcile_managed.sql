-- uses: read_holder_positions, book_holder_totals
WITH custody AS (
    SELECT as_of_date, tax_id, instrument_code,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS custody_qty
    FROM read_holder_positions
    WHERE tax_id IS NOT NULL AND instrument_code IS NOT NULL
      AND instrument_type IS DISTINCT FROM 'CFF'
    GROUP BY ALL
)
SELECT as_of_date, tax_id, instrument_code, custody_qty, book_qty,
       (coalesce(custody_qty, 0) - coalesce(book_qty, 0))::DECIMAL(28, 8) AS diff
FROM custody FULL JOIN book_holder_totals USING (as_of_date, tax_id, instrument_code)
