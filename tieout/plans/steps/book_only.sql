-- uses: reconcile_instruments
SELECT * EXCLUDE (book_only, custody_only) FROM reconcile_instruments WHERE book_qty = -diff
