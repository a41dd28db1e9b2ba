-- uses: reconcile_instruments
SELECT *, strftime(as_of_date, '%Y%m%d') AS date_stamp FROM reconcile_instruments
