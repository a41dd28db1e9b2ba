-- uses: fund_holdings, book_holder_totals
WITH custody AS (
    SELECT as_of_date, tax_id, instrument_code,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS custody_qty
    FROM fund_holdings
    WHERE tax_id IS NOT NULL AND instrument_code IS NOT NULL
    GROUP BY ALL
), book AS (
    SELECT * FROM book_holder_totals SEMI JOIN fund_holdings USING (as_of_date, tax_id)
)
SELECT as_of_date, tax_id, instrument_code, custody_qty, book_qty,
       (coalesce(custody_qty, 0) - coalesce(book_qty, 0))::DECIMAL(28, 8) AS diff
FROM custody FULL JOIN book USING (as_of_date, tax_id, instrument_code)
