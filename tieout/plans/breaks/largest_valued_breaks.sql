-- uses: reconcile_holders, typed_securities
WITH prices AS (
    SELECT DISTINCT ON (instrument_code) instrument_code, unit_price
    FROM typed_securities
    WHERE unit_price IS NOT NULL
    ORDER BY instrument_code, security_id
), valued AS (
    SELECT *, round(unit_price * diff, 6)::DECIMAL(38, 6) AS notional
    FROM reconcile_holders JOIN prices USING (instrument_code)
    WHERE diff <> 0
)
SELECT as_of_date,
       row_number() OVER (
           PARTITION BY as_of_date ORDER BY abs(notional) DESC, tax_id, instrument_code
       )::INTEGER AS priority,
       tax_id, instrument_code, diff, unit_price, notional
FROM valued
QUALIFY priority <= 100
