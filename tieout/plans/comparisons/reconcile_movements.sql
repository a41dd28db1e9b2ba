-- uses: reconcile_holders, previous_positions, business_dates
SELECT as_of_date, tax_id, instrument_code, previous_date,
       (coalesce(custody_qty, 0) - coalesce(custody_before, 0))::DECIMAL(28, 8) AS custody_move,
       (coalesce(book_qty, 0) - coalesce(book_before, 0))::DECIMAL(28, 8) AS book_move,
       CASE WHEN custody_move = book_move THEN 'matched'
            WHEN custody_move = 0 THEN 'book_only'
            WHEN book_move = 0 THEN 'custody_only'
            ELSE 'different' END AS status
FROM reconcile_holders
FULL JOIN previous_positions USING (as_of_date, tax_id, instrument_code)
JOIN business_dates USING (as_of_date)
WHERE previous_date IS NOT NULL AND (custody_move <> 0 OR book_move <> 0)
