-- uses: custody_accounts, book_positions
WITH custody AS (
    SELECT as_of_date, instrument_code, sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS custody_qty
    FROM custody_accounts
    WHERE instrument_code IS NOT NULL
    GROUP BY ALL
), book AS (
    SELECT as_of_date, instrument_code, sum(quantity)::DECIMAL(28, 8) AS book_qty
    FROM book_positions
    GROUP BY ALL
)
SELECT as_of_date, instrument_code, custody_qty, book_qty,
       (coalesce(custody_qty, 0) - coalesce(book_qty, 0))::DECIMAL(28, 8) AS diff,
       book_qty IS NOT NULL AND coalesce(custody_qty, 0) = 0 AS book_only,
       custody_qty IS NOT NULL AND coalesce(book_qty, 0) = 0 AS custody_only
FROM custody FULL JOIN book USING (as_of_date, instrument_code)
