-- Measures every pair of a date.
-- uses: reconcile_instruments
WITH codes AS (
    SELECT *, upper(regexp_replace(instrument_code, '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM reconcile_instruments
    WHERE folded <> ''
)
SELECT as_of_date,
       book.instrument_code AS book_code,
       custody.instrument_code AS custody_code,
       levenshtein(book.folded, custody.folded)::INTEGER AS distance,
       book.book_qty,
       custody.custody_qty,
       book.book_qty = custody.custody_qty AS same_quantity
FROM codes AS book JOIN codes AS custody USING (as_of_date)
WHERE book.book_only AND custody.custody_only AND book_code <> custody_code AND distance <= 1
