-- uses: fund_holdings, read_fund_registry
WITH orphan AS (
    SELECT as_of_date, fund_short_name,
           count(*) AS line_count,
           count(DISTINCT instrument_code) AS instruments,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
    FROM fund_holdings
    WHERE tax_id IS NULL
    GROUP BY ALL
)
SELECT as_of_date, fund_short_name,
       CASE WHEN fund_short_name IS NULL THEN 'no_name'
            WHEN EXISTS (SELECT 1 FROM read_fund_registry
                         WHERE as_of_date = orphan.as_of_date
                           AND fund_short_name = orphan.fund_short_name) THEN 'not_kept'
            ELSE 'absent' END AS reason,
       line_count, instruments, quantity,
       (SELECT arg_max(tax_id, as_of_date) FROM read_fund_registry
        WHERE kept AND as_of_date < orphan.as_of_date
          AND fund_short_name = orphan.fund_short_name) AS last_known_tax_id
FROM orphan
