-- uses: reconcile_instruments
SELECT coalesce(COLUMNS(* EXCLUDE (book_only, custody_only))::VARCHAR, 'NA'),
       if(book_only, 'Sim', 'Não') AS book_only,
       if(custody_only, 'Sim', 'Não') AS custody_only
FROM reconcile_instruments
