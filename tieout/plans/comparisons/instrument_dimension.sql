-- uses: custody_accounts, book_positions, short_names
WITH custody AS (
    SELECT as_of_date, instrument_code,
           any_value(instrument_type ORDER BY source_rank, file_name, line_no) AS custody_type,
           any_value(issue_date ORDER BY source_rank, file_name, line_no) AS custody_issue_date,
           any_value(maturity_date ORDER BY source_rank, file_name, line_no)
               AS custody_maturity_date
    FROM custody_accounts
    WHERE instrument_code IS NOT NULL
    GROUP BY ALL
), book AS (
    SELECT as_of_date, instrument_code,
           any_value(short_name ORDER BY client_id, security_id, maturity_date) AS short_name,
           any_value(maturity_date ORDER BY client_id, security_id, maturity_date)
               AS book_maturity_date
    FROM book_positions JOIN short_names USING (security_id)
    GROUP BY ALL
)
SELECT * FROM custody FULL JOIN book USING (as_of_date, instrument_code)
