-- uses: reconcile_instruments, instrument_dimension
SELECT as_of_date, instrument_code,
       custody_type AS instrument_type,
       custody_issue_date AS issue_date,
       custody_maturity_date AS maturity_date
FROM reconcile_instruments LEFT JOIN instrument_dimension USING (as_of_date, instrument_code)
WHERE custody_only AND custody_type IS DISTINCT FROM 'CFF'
