-- uses: holder_breaks
SELECT as_of_date, tax_id, instrument_code, diff,
       CASE WHEN previous_date IS NOT NULL AND coalesce(custody_qty, 0) = coalesce(book_before, 0)
                THEN 'settlement_lag'
            WHEN coalesce(custody_qty, 0) = 0 THEN 'book_only'
            WHEN coalesce(book_qty, 0) = 0 THEN 'custody_only'
            WHEN abs(diff) < 0.01 THEN 'rounding'
            WHEN custody_qty + book_qty = 0 THEN 'sign'
            WHEN list_bool_or([custody_qty = book_qty * factor OR book_qty = custody_qty * factor
                               FOR factor IN [10, 100, 1000]]) THEN 'factor'
            ELSE 'unexplained' END AS cause
FROM holder_breaks
