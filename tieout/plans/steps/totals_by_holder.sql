-- uses: exclude_fund_shares, fund_holdings, book_positions
SELECT source, tax_id, instrument_code, as_of_date,
       sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
FROM (
    SELECT 'holder' AS source, * FROM exclude_fund_shares
    UNION ALL BY NAME SELECT 'fund' AS source, * FROM fund_holdings
    UNION ALL BY NAME SELECT 'book' AS source, * FROM book_positions
)
WHERE tax_id IS NOT NULL AND instrument_code IS NOT NULL
GROUP BY ALL
