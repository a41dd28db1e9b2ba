-- uses: flagged_book_only
SELECT * FROM flagged_book_only
