SELECT as_of_date, client_id, security_id, quantity
FROM position_history
WHERE client_id NOT IN (SELECT client_id FROM excluded_clients)
