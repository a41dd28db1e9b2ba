-- uses: judged_lots
SELECT as_of_date, client_id, security_id, maturity_date, instrument_code, description,
       holder_name, tax_id, sum(coalesce(quantity, 0))::DECIMAL(28, 8) AS quantity
FROM judged_lots
WHERE outcome = 'in_scope'
GROUP BY ALL
