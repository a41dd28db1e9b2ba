-- The book-only codes, flagged by the break lists that they occur in.
-- uses: reconcile_instruments, managed_break_list, reconcile_funds
SELECT as_of_date, instrument_code, book_qty,
       EXISTS (SELECT 1 FROM managed_break_list
               WHERE as_of_date = code.as_of_date
                 AND instrument_code = code.instrument_code) AS in_managed_breaks,
       EXISTS (SELECT 1 FROM reconcile_funds
               WHERE diff <> 0 AND as_of_date = code.as_of_date
                 AND instrument_code = code.instrument_code) AS in_fund_breaks
FROM reconcile_instruments AS code
WHERE book_only
