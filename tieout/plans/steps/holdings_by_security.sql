-- uses: load_book_snapshot
SELECT * FROM load_book_snapshot
