-- uses: read_omnibus_positions, read_holder_positions
WITH pooled AS (
    SELECT as_of_date, participant, instrument_code,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS omnibus_qty
    FROM read_omnibus_positions
    WHERE instrument_code IS NOT NULL AND account IS DISTINCT FROM participant || '003'
    GROUP BY ALL
), behind AS (
    SELECT as_of_date, participant, instrument_code,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS holder_qty,
           count(DISTINCT tax_id) AS holders
    FROM read_holder_positions
    WHERE instrument_code IS NOT NULL
    GROUP BY ALL
)
SELECT as_of_date, participant, instrument_code, omnibus_qty, holder_qty,
       (coalesce(omnibus_qty, 0) - coalesce(holder_qty, 0))::DECIMAL(28, 8) AS diff,
       coalesce(holders, 0) AS holders
FROM pooled FULL JOIN behind USING (as_of_date, participant, instrument_code)
WHERE diff <> 0
