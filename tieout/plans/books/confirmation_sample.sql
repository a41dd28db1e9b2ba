-- uses: book_positions
WITH holdings AS (
    SELECT as_of_date, client_id, security_id,
           round(sum(quantity) * any_value(unit_price), 6)::DECIMAL(38, 6) AS notional
    FROM book_positions JOIN securities USING (security_id)
    GROUP BY ALL
    HAVING notional > 0
), stretches AS (
    SELECT *, 400 * sum(notional) OVER (
               PARTITION BY as_of_date ORDER BY client_id, security_id) AS scaled_end
    FROM holdings
), points AS (
    SELECT as_of_date, sum(notional) * (2 * unnest(range(1, 201)) - 1) AS scaled_point
    FROM holdings
    GROUP BY as_of_date
)
SELECT points.as_of_date, client_id, security_id, notional, count(*)::INTEGER AS hits
FROM points
ASOF JOIN stretches ON points.as_of_date = stretches.as_of_date AND scaled_point <= scaled_end
GROUP BY ALL
