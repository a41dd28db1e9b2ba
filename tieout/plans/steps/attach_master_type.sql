-- uses: reconcile_managed, master_types
SELECT as_of_date, tax_id, instrument_code, diff, instrument_type
FROM reconcile_managed LEFT JOIN master_types USING (instrument_code)
WHERE diff <> 0
