SELECT as_of_date, client_id, security_id, maturity_date::DATE AS maturity_date,
       sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
FROM position_history
GROUP BY ALL
