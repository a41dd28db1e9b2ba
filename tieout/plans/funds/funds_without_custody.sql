-- uses: book_positions, client_directory, fund_holdings
WITH fund AS (
    SELECT as_of_date, client_id, tax_id,
           count(DISTINCT instrument_code) AS instruments,
           sum(quantity)::DECIMAL(28, 8) AS book_qty
    FROM book_positions ANTI JOIN fund_holdings USING (as_of_date, tax_id)
    WHERE client_id IN (SELECT client_id FROM client_directory WHERE is_fund)
    GROUP BY ALL
)
SELECT *,
       (SELECT max(as_of_date) FROM fund_holdings
        WHERE tax_id = fund.tax_id AND as_of_date < fund.as_of_date) AS last_custody_date
FROM fund
