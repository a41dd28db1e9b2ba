-- uses: reconcile_instruments
SELECT as_of_date,
       nullif(trim(replace(instrument_code, '#', ''), E' \t\r\n'), '') AS clean_code,
       count(*) AS spellings,
       sum(custody_qty)::DECIMAL(28, 8) AS custody_qty,
       sum(book_qty)::DECIMAL(28, 8) AS book_qty,
       sum(diff)::DECIMAL(28, 8) AS diff,
       sum(diff) = 0 AND bool_or(diff <> 0) AS resolved
FROM reconcile_instruments
WHERE clean_code IS NOT NULL
GROUP BY as_of_date, clean_code
HAVING bool_or(contains(instrument_code, '#'))
