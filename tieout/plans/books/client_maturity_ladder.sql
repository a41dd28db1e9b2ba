-- uses: book_positions
WITH valued AS (
    SELECT as_of_date, client_id, unit_price,
           held.maturity_date - as_of_date AS days_left,
           round(unit_price * quantity, 6) AS notional
    FROM book_positions AS held JOIN securities USING (security_id)
)
SELECT as_of_date, client_id,
       CASE WHEN days_left <= 0 THEN 'matured'
            WHEN days_left <= 30 THEN 'month'
            WHEN days_left <= 365 THEN 'year'
            WHEN days_left <= 1825 THEN 'five_years'
            WHEN days_left > 1825 THEN 'longer'
            ELSE 'unknown' END AS bucket,
       count(*) AS positions,
       count(*) - count(unit_price) AS unpriced,
       coalesce(sum(notional), 0)::DECIMAL(38, 6) AS notional
FROM valued
GROUP BY ALL
