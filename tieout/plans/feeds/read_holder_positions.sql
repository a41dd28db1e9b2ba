-- uses: judged_lines
SELECT file_name, line_no, participant, as_of_date,
       nullif(trim(translate(cells[5], '.,-/', ''), E' \t\r\n'), '') AS tax_id,
       cells[6] AS holder_name,
       cells[8] AS instrument_type,
       cells[9] AS instrument_code,
       quantity
FROM judged_lines
WHERE feed = 'holder' AND reason IS NULL
