-- uses: reconcile_instruments
SELECT as_of_date,
       sum(custody_qty)::DECIMAL(28, 8) AS custody_qty,
       sum(book_qty)::DECIMAL(28, 8) AS book_qty,
       sum(diff)::DECIMAL(28, 8) AS diff
FROM reconcile_instruments
GROUP BY ALL
