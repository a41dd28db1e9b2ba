-- uses: managed_break_list
SELECT as_of_date, tax_id, client_id, holder_name, instrument_code, diff FROM managed_break_list
