-- uses: reconcile_managed, holder_dimension
SELECT as_of_date, tax_id, client_id, holder_name, instrument_code, diff
FROM reconcile_managed LEFT JOIN holder_dimension USING (as_of_date, tax_id)
WHERE diff <> 0
