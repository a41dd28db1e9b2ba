-- uses: reconcile_instruments, reconcile_funds, read_omnibus_positions, read_holder_positions
-- uses: fund_holdings, book_positions
WITH entries (as_of_date, instrument_code, share, quantity) AS (
    SELECT as_of_date, instrument_code, if(account = participant || '003', 'own', 'gap'), quantity
    FROM read_omnibus_positions
    UNION ALL
    SELECT as_of_date, instrument_code, 'unregistered', quantity
    FROM fund_holdings WHERE tax_id IS NULL
    UNION ALL
    SELECT as_of_date, instrument_code, 'fund', diff FROM reconcile_funds
    UNION ALL
    SELECT as_of_date, instrument_code, 'gap', -quantity FROM read_holder_positions
    UNION ALL
    SELECT as_of_date, instrument_code, 'rest', quantity FROM read_holder_positions
    UNION ALL
    SELECT as_of_date, instrument_code, 'rest', -quantity
    FROM book_positions ANTI JOIN fund_holdings USING (as_of_date, tax_id)
)
SELECT as_of_date, instrument_code, diff,
       coalesce(sum(quantity) FILTER (share = 'own'), 0)::DECIMAL(28, 8) AS own_account_qty,
       coalesce(sum(quantity) FILTER (share = 'unregistered'), 0)::DECIMAL(28, 8)
           AS unregistered_fund_qty,
       coalesce(sum(quantity) FILTER (share = 'fund'), 0)::DECIMAL(28, 8) AS fund_diff,
       coalesce(sum(quantity) FILTER (share = 'gap'), 0)::DECIMAL(28, 8) AS feed_gap,
       coalesce(sum(quantity) FILTER (share = 'rest'), 0)::DECIMAL(28, 8) AS remaining_diff
FROM reconcile_instruments LEFT JOIN entries USING (as_of_date, instrument_code)
WHERE diff <> 0
GROUP BY ALL
