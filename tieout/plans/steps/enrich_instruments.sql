-- uses: reconcile_instruments, instrument_dimension
SELECT instrument_dimension.*, diff
FROM reconcile_instruments JOIN instrument_dimension USING (as_of_date, instrument_code)
WHERE diff <> 0
