SELECT as_of_date, client_id, security_id,
       count(*) AS lots,
       sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity,
       min(maturity_date::DATE) AS first_maturity_date
FROM position_history
GROUP BY ALL
