-- uses: reconcile_holders
WITH stretches AS (
    SELECT *,
           sum(abs(diff)) OVER (PARTITION BY as_of_date, instrument_code, diff > 0
                                ORDER BY abs(diff) DESC, tax_id) AS high,
           high - abs(diff) AS low
    FROM reconcile_holders
    WHERE diff <> 0
)
SELECT as_of_date, instrument_code,
       giver.tax_id AS from_tax_id,
       taker.tax_id AS to_tax_id,
       (least(giver.high, taker.high) - greatest(giver.low, taker.low))::DECIMAL(28, 8) AS quantity,
       giver.diff = -taker.diff AS exact_offset
FROM stretches AS giver JOIN stretches AS taker USING (as_of_date, instrument_code)
WHERE giver.diff > 0 AND taker.diff < 0 AND giver.low < taker.high AND taker.low < giver.high
