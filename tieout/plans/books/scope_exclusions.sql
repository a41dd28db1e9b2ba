-- uses: judged_lots
SELECT as_of_date, outcome,
       count(*) AS lots,
       count(DISTINCT client_id) AS client_count,
       count(DISTINCT security_id) AS security_count,
       sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
FROM judged_lots
GROUP BY ALL
