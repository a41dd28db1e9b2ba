-- uses: custody_accounts
SELECT source_rank, file_name, line_no, as_of_date, instrument_code, quantity FROM custody_accounts
