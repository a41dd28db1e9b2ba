-- uses: totals_by_instrument
SELECT instrument_code, as_of_date, sum(quantity)::DECIMAL(28, 8) AS quantity
FROM totals_by_instrument
WHERE source <> 'book'
GROUP BY ALL
