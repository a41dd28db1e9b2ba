-- Each day's first custody name per tax id, null tax ids included.
-- uses: read_holder_positions, fund_holdings
SELECT as_of_date, tax_id,
       any_value(holder_name ORDER BY source_rank, file_name, line_no) AS holder_name
FROM (
    SELECT 0 AS source_rank, file_name, line_no, as_of_date, tax_id, holder_name
    FROM read_holder_positions
    UNION ALL
    SELECT 1, file_name, line_no, as_of_date, tax_id, fund_name FROM fund_holdings
)
GROUP BY ALL
