-- uses: reconcile_funds, holder_dimension, instrument_dimension
WITH first_clients AS (
    SELECT * FROM holder_dimension
    QUALIFY client_id = min(client_id) OVER (PARTITION BY as_of_date, tax_id)
)
SELECT as_of_date, instrument_code, holder_name, client_id, short_name, custody_issue_date,
       custody_maturity_date, book_maturity_date, custody_qty, book_qty, diff
FROM reconcile_funds
LEFT JOIN first_clients USING (as_of_date, tax_id)
LEFT JOIN instrument_dimension USING (as_of_date, instrument_code)
WHERE diff <> 0 AND custody_type IS DISTINCT FROM 'CFF'
