-- uses: judged_lines
WITH records AS (
    SELECT file_name, line_no, as_of_date,
           cells[1] AS account,
           cells[2] AS fund_name,
           nullif(trim(translate(cells[3], '.,-/', ''), E' \t\r\n'), '') AS tax_id,
           cells[4] AS fund_short_name
    FROM judged_lines
    WHERE feed = 'registry' AND reason IS NULL
), ranked AS (
    SELECT *,
           tax_id IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY as_of_date, tax_id ORDER BY file_name, line_no) AS first_of_tax_id
    FROM records
)
SELECT * EXCLUDE (first_of_tax_id),
       first_of_tax_id AND fund_short_name IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY as_of_date, fund_short_name, first_of_tax_id
           ORDER BY file_name, line_no) AS kept
FROM ranked
