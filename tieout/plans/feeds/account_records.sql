-- The accepted lines of the two feeds that share the positions layout.
-- uses: judged_lines
SELECT feed, file_name, line_no, participant, as_of_date,
       cells[1] AS fund_short_name,
       cells[2] AS account,
       cells[4] AS instrument_type,
       cells[5] AS instrument_code,
       CASE WHEN regexp_full_match(cells[9], '[0-9]{8}') AND cells[9] >= '0001'
            THEN try_strptime(cells[9], '%Y%m%d')::DATE END AS issue_date,
       CASE WHEN regexp_full_match(cells[10], '[0-9]{8}') AND cells[10] >= '0001'
            THEN try_strptime(cells[10], '%Y%m%d')::DATE END AS maturity_date,
       quantity
FROM judged_lines
WHERE feed IN ('omnibus', 'fund') AND reason IS NULL
