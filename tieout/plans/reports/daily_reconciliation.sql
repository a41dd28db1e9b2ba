-- uses: report_digest
SELECT * FROM report_digest WHERE as_of_date = DATE '2023-03-24'
