-- uses: judged_lots, reconcile_instruments
WITH on_time AS (
    SELECT as_of_date, instrument_code,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS book_qty_before
    FROM judged_lots
    WHERE outcome = 'in_scope' AND posted_at::DATE <= as_of_date
    GROUP BY ALL
)
SELECT as_of_date, instrument_code,
       if(custody_qty IS NULL AND book_qty_before IS NULL, 'inserted', 'updated') AS change,
       book_qty_before,
       book_qty AS book_qty_after,
       if(change = 'updated', coalesce(custody_qty, 0) - coalesce(book_qty_before, 0), NULL)
           ::DECIMAL(28, 8) AS diff_before,
       diff AS diff_after
FROM reconcile_instruments LEFT JOIN on_time USING (as_of_date, instrument_code)
WHERE book_qty IS DISTINCT FROM book_qty_before
