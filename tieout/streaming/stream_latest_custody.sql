-- uses: read_holder_positions
WITH daily AS (
    SELECT participant, tax_id, instrument_code, as_of_date,
           sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity,
           as_of_date = max(as_of_date) OVER (PARTITION BY participant) AS is_current
    FROM read_holder_positions
    GROUP BY participant, tax_id, instrument_code, as_of_date
)
SELECT *
FROM daily
WHERE tax_id IS NOT NULL AND instrument_code IS NOT NULL
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY participant, tax_id, instrument_code)
